-- uses: prediction_index, daily_returns
SELECT date, universe, symbol, close, arith_ret, log_ret
FROM prediction_index
JOIN daily_returns USING (date, symbol)
JOIN trading_days USING (date)
WHERE prev_date >= (SELECT min(date) - 2 FROM prediction_index)
