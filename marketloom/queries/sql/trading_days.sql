-- uses: current_bars
SELECT date, row_number() OVER days - 1 AS day, lag(date) OVER days AS prev_date
FROM (SELECT DISTINCT date FROM current_bars)
WINDOW days AS (ORDER BY date)
