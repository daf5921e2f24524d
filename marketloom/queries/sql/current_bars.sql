SELECT
    date,
    symbol,
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    if(isfinite(adj_close), adj_close, NULL) AS adj_close,
    volume,
    fetched_at
FROM price_bars
WHERE symbol IS NOT NULL AND date >= DATE '2010-01-01'
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY fetched_at DESC) = 1
