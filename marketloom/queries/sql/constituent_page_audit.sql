-- uses: constituents_from_html, ticker_columns
SELECT
    page_id,
    universe,
    fetched_at,
    len(regexp_extract_all(coalesce(html, ''), '(?i)<table\b'))::INTEGER AS n_tables,
    table_number::INTEGER AS table_number,
    column_number::INTEGER AS column_number,
    header,
    coalesce(listed, 0)::INTEGER AS n_symbols,
    CASE
        WHEN n_tables = 0 THEN 'no_table'
        WHEN header IS NULL THEN 'no_ticker_column'
        WHEN listed IS NULL THEN 'no_symbols'
        ELSE 'ok'
    END AS status
FROM constituent_pages
LEFT JOIN ticker_columns USING (page_id)
LEFT JOIN (
    SELECT page_id, count(*) AS listed FROM constituents_from_html GROUP BY page_id
) USING (page_id)
