-- uses: listed_members, daily_returns, latest_predictions
SELECT
    date,
    universe,
    symbol,
    log_ret,
    model_name,
    version,
    pred_log_ret,
    pred_log_ret - log_ret AS error
FROM listed_members
JOIN daily_returns USING (symbol)
LEFT JOIN latest_predictions USING (date, universe, symbol)
