-- uses: usable_records
SELECT
    universe,
    date,
    count(*) AS n_predictions,
    count(DISTINCT path) AS n_files,
    max(modified_at) AS last_modified_at
FROM usable_records
GROUP BY ALL
