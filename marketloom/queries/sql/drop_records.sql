-- uses: drop_files
SELECT path, modified_at, universe, header, texts, dates
FROM drop_files
JOIN (
    SELECT path, list(text ORDER BY place) AS texts, list(as_date ORDER BY place) AS dates
    FROM drop_cells
    WHERE line > 1
    GROUP BY path, line
) USING (path)
