-- uses: download_cells
SELECT download_id, date, symbol, close
FROM download_cells
WHERE symbol IS NOT NULL
    AND list_contains(requested, symbol)
    AND date IS NOT NULL
    AND close IS NOT NULL
