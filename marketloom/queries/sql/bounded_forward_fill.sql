-- uses: current_bars, trading_days
WITH observed AS (
    SELECT symbol, day, adj_close
    FROM current_bars
    JOIN trading_days USING (date)
    WHERE adj_close > 0
),
grid AS (
    SELECT symbol, date, day
    FROM (SELECT symbol, min(day) AS first_day FROM observed GROUP BY symbol)
    JOIN trading_days ON day >= first_day
)
SELECT
    grid.date,
    grid.symbol,
    if(grid.day - observed.day <= 5, adj_close, NULL) AS close,
    (grid.day - observed.day)::INTEGER AS age
FROM grid
ASOF JOIN observed ON grid.symbol = observed.symbol AND grid.day >= observed.day
