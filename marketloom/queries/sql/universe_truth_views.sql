SELECT date, universe, symbol, close, arith_ret, log_ret
FROM stored_truth
JOIN stored_membership USING (date, universe, symbol)
WHERE universe IN ('SP500', 'DOW30', 'NASDAQ100')
