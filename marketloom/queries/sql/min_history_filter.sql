-- uses: current_bars
SELECT
    date,
    symbol,
    adj_close AS close,
    count(*) OVER (PARTITION BY symbol ORDER BY date) AS n_closes
FROM current_bars
WHERE adj_close > 0
QUALIFY n_closes >= 252
