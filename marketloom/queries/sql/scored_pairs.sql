-- uses: latest_predictions, daily_returns
SELECT *, pred_log_ret - log_ret AS error
FROM latest_predictions
JOIN daily_returns USING (date, symbol)
