-- uses: window_eligibility, bounded_forward_fill
WITH filled_returns AS (
    SELECT date, symbol, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY date)) AS log_ret
    FROM bounded_forward_fill
)
SELECT
    window_end,
    symbol,
    date,
    log_ret,
    coalesce(log_ret - avg(log_ret) OVER (PARTITION BY window_end, symbol), 0) AS x
FROM (SELECT DISTINCT window_end, symbol FROM window_eligibility WHERE eligible)
JOIN window_days USING (window_end)
LEFT JOIN filled_returns USING (date, symbol)
