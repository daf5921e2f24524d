-- uses: current_bars, trading_days
WITH paired AS (
    SELECT today.date, today.symbol, today.adj_close AS close, earlier.adj_close AS prev_close
    FROM current_bars today
    JOIN trading_days days ON days.date = today.date
    JOIN current_bars earlier ON earlier.symbol = today.symbol AND earlier.date = days.prev_date
)
SELECT *, close / prev_close - 1 AS arith_ret, ln(close / prev_close) AS log_ret
FROM paired
WHERE isfinite(close / prev_close) AND close / prev_close > 0
