-- uses: drop_cells
SELECT
    path,
    modified_at,
    if(contains(path, '/'), split_part(path, '/', 1), 'UNKNOWN') AS universe,
    list(text ORDER BY place) FILTER (line = 1) AS header,
    coalesce(max(line) - 1, 0) AS n_records
FROM prediction_files
LEFT JOIN drop_cells USING (path)
WHERE ends_with(path, '.csv')
GROUP BY path, modified_at
