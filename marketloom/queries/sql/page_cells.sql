-- Decodes only the entities that constituents pages commonly hold.
WITH page_tables AS (
    SELECT page_id, unnest(found) AS html, generate_subscripts(found, 1) AS table_number
    FROM (
        SELECT page_id, regexp_extract_all(html, '(?is)<table\b.*?</table>') AS found
        FROM constituent_pages
    )
),
table_rows AS (
    SELECT page_id, table_number, unnest(found) AS html, generate_subscripts(found, 1) AS line
    FROM (SELECT *, regexp_extract_all(html, '(?is)<tr\b.*?</tr>') AS found FROM page_tables)
),
row_cells AS (
    SELECT
        page_id,
        table_number,
        line,
        generate_subscripts(found, 1) AS column_number,
        unnest(found) AS html
    FROM (SELECT *, regexp_extract_all(html, '(?is)<t[dh]\b.*?</t[dh]>') AS found FROM table_rows)
)
SELECT
    * EXCLUDE (html),
    html.regexp_replace('<[^>]*>', '', 'g')
        .replace('&nbsp;', ' ')
        .replace('&#46;', '.')
        .replace('&amp;', '&')
        .regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text
FROM row_cells
