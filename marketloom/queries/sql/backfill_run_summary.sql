-- uses: full_backfill
WITH named AS (
    SELECT universe FROM constituents WHERE universe IS NOT NULL
    UNION
    SELECT universe FROM constituent_pages
),
counted AS (
    SELECT
        universe,
        count(DISTINCT (universe, symbol)) FILTER (symbol IS NOT NULL) AS n_symbols,
        count(DISTINCT (universe, symbol)) FILTER (date IS NOT NULL) AS n_with_bars,
        count(date) AS n_rows
    FROM named
    LEFT JOIN universe_symbols USING (universe)
    LEFT JOIN full_backfill USING (universe, symbol)
    GROUP BY ROLLUP (universe)
)
SELECT
    universe,
    CASE
        WHEN universe IS NULL THEN 'total'
        WHEN n_symbols = 0 THEN 'no_symbols'
        WHEN n_with_bars = 0 THEN 'no_prices'
        ELSE 'written'
    END AS status,
    n_symbols,
    n_with_bars,
    n_rows
FROM counted
