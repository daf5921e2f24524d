-- uses: drop_records, prediction_file_audit
WITH fields AS (
    SELECT
        path,
        modified_at,
        dates[list_position(header, date_column)] AS date,
        universe,
        upper(texts[list_position(header, symbol_column)]) AS symbol,
        texts[list_position(header, value_column)] AS number,
        if('model_name' IN header, texts[list_position(header, 'model_name')], 'baseline')
            AS model_name,
        if('version' IN header, texts[list_position(header, 'version')], 'v1') AS version,
        if(
            'run_timestamp' IN header,
            texts[list_position(header, 'run_timestamp')],
            '2025-11-14 23:00:00'
        ) AS stamp
    FROM drop_records
    JOIN prediction_file_audit USING (path, universe)
    WHERE status = 'ok'
)
SELECT
    * EXCLUDE (number, stamp),
    try_cast(number AS DOUBLE) AS pred_log_ret,
    CASE
        WHEN regexp_full_match(stamp, '[\d-]{10}[T ][\d:.]{8,}')
            THEN try_cast(stamp || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(stamp, '[\d-]{10}[T ][\d:.]{8,}(Z|[+-][\d:]+)')
            THEN try_cast(stamp AS TIMESTAMPTZ)
    END AS run_timestamp
FROM fields
WHERE date IS NOT NULL
    AND symbol IS NOT NULL
    AND regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(pred_log_ret)
