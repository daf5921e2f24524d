-- uses: analysed_members, centred_returns
WITH vectors AS (
    SELECT universe, window_end, symbol, list(x ORDER BY date) AS x, sum(x * x) / 252 AS variance
    FROM analysed_members
    JOIN centred_returns USING (window_end, symbol)
    GROUP BY ALL
)
SELECT
    universe,
    window_end,
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    list_dot_product(a.x, b.x) / 252 AS covariance,
    if(a.symbol = b.symbol, 1, covariance / nullif(sqrt(a.variance * b.variance), 0)) AS correlation
FROM vectors a
JOIN vectors b USING (universe, window_end)
WHERE a.symbol <= b.symbol
