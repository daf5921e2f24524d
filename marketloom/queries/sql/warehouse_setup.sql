SELECT table_name, day, count(*) AS n_rows, count(DISTINCT universe) AS n_universes
FROM (
    SELECT 'truth' AS table_name, date AS day, universe FROM stored_truth
    UNION ALL
    SELECT 'universe_membership', date, universe FROM stored_membership
    UNION ALL
    SELECT 'predictions', date, universe FROM stored_predictions
    UNION ALL
    SELECT 'metrics_history', run_date, universe FROM stored_metrics
)
GROUP BY ALL
