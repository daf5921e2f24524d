-- uses: trading_days
SELECT (last_day.day - 252) // 21 AS window_index, last_day.date AS window_end, inside.date
FROM trading_days last_day
JOIN trading_days inside ON inside.day BETWEEN last_day.day - 251 AND last_day.day
WHERE last_day.date < DATE '2025-11-14' AND last_day.day >= 252 AND (last_day.day - 252) % 21 = 0
