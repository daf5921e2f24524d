-- uses: download_cells
SELECT download_id, date, symbol, open, high, low, close, volume
FROM download_cells
WHERE ticker IS NOT NULL AND list_contains(requested, ticker)
