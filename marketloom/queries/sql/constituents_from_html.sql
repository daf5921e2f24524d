-- uses: page_cells, ticker_columns
SELECT DISTINCT page_id, universe, replace(text, '.', '-') AS symbol
FROM page_cells
JOIN ticker_columns USING (page_id, table_number, column_number)
JOIN constituent_pages USING (page_id)
WHERE line > 1 AND text <> ''
