-- uses: current_bars
WITH cached AS (
    SELECT
        symbol,
        max(fetched_at) AS last_fetched_at,
        max(date) FILTER (adj_close IS NOT NULL) AS last_priced_date
    FROM (SELECT DISTINCT symbol FROM constituents WHERE symbol <> '')
    LEFT JOIN current_bars USING (symbol)
    GROUP BY symbol
)
SELECT
    *,
    CASE
        WHEN last_fetched_at IS NULL THEN 'missing'
        WHEN last_fetched_at < TIMESTAMPTZ '2025-11-13 23:00:00+00' THEN 'stale'
        ELSE 'fresh'
    END AS status,
    if(status = 'fresh', NULL, coalesce(last_priced_date + 1, DATE '2010-01-01')) AS fetch_from
FROM cached
