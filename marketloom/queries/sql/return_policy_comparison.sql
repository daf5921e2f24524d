-- uses: padded_returns, daily_returns, gap_spanning_returns
WITH policies AS (
    SELECT symbol, unnest(['padded', 'strict', 'skip_missing']) AS policy
    FROM (SELECT DISTINCT symbol FROM current_bars)
),
written AS (
    SELECT 'padded' AS policy, date, symbol, arith_ret, log_ret FROM padded_returns
    UNION ALL
    SELECT 'strict', date, symbol, arith_ret, log_ret FROM daily_returns
    UNION ALL
    SELECT 'skip_missing', date, symbol, arith_ret, log_ret FROM gap_spanning_returns
)
SELECT
    symbol,
    policy,
    count(date) AS n_rows,
    count(arith_ret) AS n_arith,
    count(log_ret) AS n_log,
    avg(abs(arith_ret)) AS mean_abs_ret
FROM policies
LEFT JOIN written USING (symbol, policy)
GROUP BY ALL
