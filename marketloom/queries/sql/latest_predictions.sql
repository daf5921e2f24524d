SELECT *
FROM stored_predictions
WHERE date IS NOT NULL AND universe IS NOT NULL AND symbol IS NOT NULL AND isfinite(pred_log_ret)
QUALIFY row_number() OVER (
    PARTITION BY date, universe, symbol, model_name, version
    ORDER BY run_timestamp DESC NULLS LAST, pred_log_ret DESC
) = 1
