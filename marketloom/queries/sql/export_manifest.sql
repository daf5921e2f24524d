-- uses: yearly_export
SELECT
    universe,
    year,
    'csv/' || universe || '/' || year || '.csv' AS name,
    count(*) AS n_rows,
    count(close) AS n_priced,
    count(DISTINCT symbol) AS n_symbols,
    min(date) AS first_date,
    max(date) AS last_date
FROM yearly_export
GROUP BY universe, year
