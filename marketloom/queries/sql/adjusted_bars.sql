-- uses: current_bars
SELECT
    date,
    symbol,
    if(isfinite(open * adj_close / close), open * adj_close / close, NULL) AS open,
    if(isfinite(high * adj_close / close), high * adj_close / close, NULL) AS high,
    if(isfinite(low * adj_close / close), low * adj_close / close, NULL) AS low,
    adj_close AS close,
    volume
FROM current_bars
