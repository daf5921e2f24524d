-- uses: daily_refresh_stream, predictions_upsert, model_tracker
WITH truth AS (
    SELECT * FROM daily_refresh_stream
    UNION ALL
    SELECT * FROM stored_truth ANTI JOIN daily_refresh_stream USING (date, universe, symbol)
),
membership AS (
    SELECT date, universe, symbol FROM daily_refresh_stream
    UNION ALL
    SELECT * FROM stored_membership ANTI JOIN daily_refresh_stream USING (date, universe, symbol)
),
metrics AS (
    SELECT * FROM stored_metrics
    UNION ALL
    (SELECT * FROM model_tracker EXCEPT SELECT * FROM stored_metrics)
),
together AS (
    SELECT universe, date, 'truth' AS source, log_ret FROM truth
    UNION ALL
    SELECT universe, date, 'membership', NULL FROM membership
    UNION ALL
    SELECT universe, date, 'predictions', NULL FROM predictions_upsert
    UNION ALL
    SELECT universe, run_date, 'metrics', NULL FROM metrics
    UNION ALL
    SELECT universe, date, 'view', NULL FROM truth JOIN membership USING (date, universe, symbol)
)
SELECT
    universe,
    date,
    count(*) FILTER (source = 'truth') AS truth_rows,
    count(*) FILTER (source = 'membership') AS membership_rows,
    count(*) FILTER (source = 'predictions') AS prediction_rows,
    count(*) FILTER (source = 'metrics') AS metric_rows,
    if(universe IN ('SP500', 'DOW30', 'NASDAQ100'), count(*) FILTER (source = 'view'), NULL)
        AS view_rows,
    avg(abs(log_ret)) FILTER (isfinite(log_ret)) AS mean_abs_ret
FROM together
WHERE universe IS NOT NULL AND date IS NOT NULL
GROUP BY universe, date
