-- uses: download_cells
SELECT
    date, symbol, open, high, low, close, volume, download_id,
    count(DISTINCT download_id) OVER (PARTITION BY date, symbol) AS n_downloads
FROM download_cells
WHERE date IS NOT NULL
    AND symbol IS NOT NULL
    AND close IS NOT NULL
    AND list_contains(requested, symbol)
QUALIFY row_number() OVER (
    PARTITION BY date, symbol
    ORDER BY download_id DESC, close DESC, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, volume DESC NULLS LAST
) = 1
