-- uses: constituents_from_html
WITH snapshots AS (
    SELECT page_id, universe, timezone('UTC', fetched_at)::DATE AS day
    FROM constituent_pages
    SEMI JOIN constituents_from_html USING (page_id)
    QUALIFY row_number() OVER (
        PARTITION BY universe, day ORDER BY fetched_at DESC, page_id DESC
    ) = 1
),
listings AS (
    SELECT universe, symbol, day
    FROM snapshots
    JOIN constituents_from_html USING (page_id, universe)
),
absences AS (
    SELECT universe, symbol, snapshots.day FROM snapshots JOIN listings USING (universe)
    EXCEPT
    SELECT universe, symbol, day FROM listings
)
SELECT
    listings.universe,
    listings.symbol,
    min(listings.day) AS valid_from,
    absences.day AS valid_to,
    count(*) AS n_snapshots
FROM listings
ASOF LEFT JOIN absences
    ON listings.universe = absences.universe
    AND listings.symbol = absences.symbol
    AND listings.day < absences.day
GROUP BY ALL
