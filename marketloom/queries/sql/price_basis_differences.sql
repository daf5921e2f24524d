-- uses: current_bars
WITH both_bases AS (
    SELECT
        date,
        symbol,
        lag(date) OVER history AS prev_date,
        ln(close / lag(close) OVER history) AS raw_log_ret,
        ln(adj_close / lag(adj_close) OVER history) AS adj_log_ret
    FROM current_bars
    WHERE close > 0 AND adj_close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, exp(adj_log_ret - raw_log_ret) AS factor
FROM both_bases
WHERE abs(adj_log_ret - raw_log_ret) > 0.01
