-- uses: predictions_load
WITH incoming AS (
    SELECT date, universe, symbol, max(pred_log_ret), model_name, version, run_timestamp
    FROM predictions_load
    GROUP BY ALL
),
together AS (
    SELECT *, false AS is_new FROM stored_predictions
    UNION ALL
    SELECT *, true FROM incoming
)
SELECT
    * EXCLUDE (is_new),
    CASE
        WHEN NOT is_new THEN 'kept'
        WHEN bool_and(is_new) OVER same_key THEN 'inserted'
        ELSE 'replaced'
    END AS outcome
FROM together
WINDOW same_key AS (PARTITION BY date, universe, symbol, model_name, version, run_timestamp)
QUALIFY is_new = bool_or(is_new) OVER same_key
