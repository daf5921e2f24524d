-- uses: download_cells
SELECT download_id, date, symbol, close
FROM download_cells
