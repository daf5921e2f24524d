-- uses: listed_members, window_days, bounded_forward_fill
WITH checked AS (
    SELECT
        window_end,
        symbol,
        count(*) FILTER (age = 0) AS observed,
        bool_or(close IS NULL) AS unfilled,
        count(DISTINCT close) FILTER (age = 0) AS prices
    FROM window_days
    JOIN bounded_forward_fill USING (date)
    GROUP BY ALL
),
seats AS (
    SELECT *, unnest((SELECT list(DISTINCT window_end) FROM window_days)) AS window_end
    FROM listed_members
)
SELECT
    universe,
    window_end,
    symbol,
    coalesce(observed, 0)::INTEGER AS n_observed,
    coalesce(unfilled, false) AS long_gap,
    coalesce(prices, 0) < 2 AS flat,
    n_observed >= 227 AND NOT long_gap AND NOT flat AS eligible
FROM seats
LEFT JOIN checked USING (window_end, symbol)
