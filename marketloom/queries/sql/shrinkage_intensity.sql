-- uses: window_covariance
WITH matrix AS (
    SELECT
        universe,
        window_end,
        count(*) FILTER (symbol_a = symbol_b) AS n,
        avg(covariance) FILTER (symbol_a = symbol_b) AS mean_variance,
        sum(if(symbol_a = symbol_b, 1, 2) * covariance ** 2) AS squares
    FROM window_covariance
    GROUP BY ALL
),
days AS (
    SELECT universe, window_end, date, sum(x * x) AS q
    FROM analysed_members
    JOIN centred_returns USING (window_end, symbol)
    GROUP BY ALL
),
terms AS (
    SELECT
        *,
        squares / n - mean_variance ** 2 AS dispersion,
        (fourth_moment - squares) / (n * 252) AS noise
    FROM matrix
    JOIN (
        SELECT universe, window_end, avg(q * q) AS fourth_moment FROM days GROUP BY ALL
    ) USING (universe, window_end)
)
SELECT
    universe,
    window_end,
    n::INTEGER AS n_symbols,
    mean_variance,
    if(dispersion = 0, 0, least(noise, dispersion) / dispersion) AS intensity
FROM terms
