-- uses: usable_records
SELECT date, universe, symbol, pred_log_ret, model_name, version, run_timestamp
FROM usable_records
