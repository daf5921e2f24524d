-- uses: predictions_load
SELECT
    DATE '2025-11-14' AS run_date,
    universe,
    'pred_count' AS metric,
    count(*)::DOUBLE AS value,
    'all' AS "window",
    TIMESTAMPTZ '2025-11-14 23:00:00+00' AS run_timestamp
FROM predictions_load
GROUP BY universe
