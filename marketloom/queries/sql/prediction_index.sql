-- uses: drop_records
WITH located AS (
    SELECT
        *,
        coalesce(list_position(header, 'date'), list_position(header, 'Date')) AS date_at,
        coalesce(
            list_position(header, 'symbol'),
            list_position(header, 'Symbol'),
            list_position(header, 'ticker'),
            list_position(header, 'Ticker')
        ) AS symbol_at
    FROM drop_records
)
SELECT DISTINCT dates[date_at] AS date, upper(texts[symbol_at]) AS symbol, universe
FROM located
WHERE date_at IS NOT NULL AND symbol_at IS NOT NULL
QUALIFY bool_and(texts[date_at] IS NULL OR dates[date_at] IS NOT NULL) OVER (PARTITION BY path)
