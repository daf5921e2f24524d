-- uses: page_cells
SELECT page_id, table_number, column_number, text AS header
FROM page_cells
SEMI JOIN (
    SELECT * FROM page_cells WHERE line = 1 AND regexp_matches(text, '(?i)ticker|symbol')
) USING (page_id, table_number)
WHERE line = 1 AND regexp_matches(text, '(?i)icker|symbol')
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY table_number, column_number) = 1
