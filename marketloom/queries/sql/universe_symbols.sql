-- uses: constituents_from_html, listed_members
WITH from_pages AS (
    SELECT universe, symbol
    FROM constituents_from_html
    JOIN constituent_pages USING (page_id, universe)
    QUALIFY rank() OVER (PARTITION BY universe ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT universe, symbol, 'page' AS source FROM from_pages
UNION ALL
SELECT universe, symbol, 'list'
FROM listed_members
ANTI JOIN from_pages USING (universe)
WHERE symbol <> ''
