-- Every cell of every CSV file, with the date that it would be read as. Line 1 is the header.
WITH lines AS (
    SELECT path, generate_subscripts(found, 1) AS line, unnest(found) AS record
    FROM (
        SELECT
            path,
            content
                .regexp_replace('^\x{FEFF}', '')
                .regexp_extract_all('("[^"]*"|[^"\r\n])+') AS found
        FROM prediction_files
        WHERE ends_with(path, '.csv')
    )
),
quoted AS (
    SELECT path, line, generate_subscripts(found, 1) AS place, unnest(found) AS cell
    FROM (
        SELECT *, regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS found
        FROM lines
    )
),
cells AS (
    SELECT
        * EXCLUDE (cell),
        nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '') AS text
    FROM quoted
)
SELECT
    *,
    if(
        regexp_matches(text, '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})($|[T ])'),
        try_strptime(text[:10], ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d'])::DATE,
        NULL
    ) AS as_date
FROM cells
