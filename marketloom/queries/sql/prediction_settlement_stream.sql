-- uses: latest_predictions, daily_returns, trading_days
SELECT
    date, universe, symbol, model_name, version, pred_log_ret, log_ret,
    CASE
        WHEN log_ret IS NOT NULL THEN 'settled'
        WHEN date > ALL (SELECT date FROM trading_days) THEN 'pending'
        WHEN date NOT IN (SELECT date FROM trading_days) THEN 'market_closed'
        ELSE 'no_return'
    END AS status
FROM latest_predictions
LEFT JOIN daily_returns USING (date, symbol)
