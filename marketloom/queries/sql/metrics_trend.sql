WITH daily AS (
    SELECT universe, metric, "window", run_date, value
    FROM stored_metrics
    WHERE universe || metric || "window" IS NOT NULL AND run_date IS NOT NULL AND isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY universe, metric, "window", run_date
        ORDER BY run_timestamp DESC NULLS LAST, value DESC
    ) = 1
)
SELECT
    *,
    lag(run_date) OVER runs AS prev_run_date,
    value - lag(value) OVER runs AS change,
    lead(run_date) OVER runs IS NULL AS is_latest
FROM daily
WINDOW runs AS (PARTITION BY universe, metric, "window" ORDER BY run_date)
