-- uses: listed_members, daily_returns
SELECT
    universe,
    date,
    count(*) AS n_symbols,
    avg(arith_ret) AS mean_ret,
    product(1 + avg(arith_ret)) OVER (PARTITION BY universe ORDER BY date) AS level
FROM listed_members
JOIN daily_returns USING (symbol)
GROUP BY universe, date
