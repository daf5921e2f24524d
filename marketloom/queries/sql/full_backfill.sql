-- uses: universe_symbols, padded_returns
SELECT date, universe, symbol, close, arith_ret, log_ret
FROM universe_symbols
JOIN padded_returns USING (symbol)
