-- uses: current_bars
WITH paired AS (
    SELECT
        date,
        symbol,
        adj_close AS close,
        lag(date) OVER history AS prev_date,
        lag(adj_close) OVER history AS prev_close,
        adj_close / prev_close AS growth
    FROM current_bars
    WHERE adj_close IS NOT NULL
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT
    * EXCLUDE (growth),
    if(isfinite(growth), growth - 1, NULL) AS arith_ret,
    if(isfinite(growth) AND growth > 0, ln(growth), NULL) AS log_ret
FROM paired
WHERE prev_date IS NOT NULL
