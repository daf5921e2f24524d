-- uses: membership_timeline, daily_returns
SELECT date, universe, symbol, close, arith_ret, log_ret
FROM membership_timeline
JOIN daily_returns USING (date, symbol)
