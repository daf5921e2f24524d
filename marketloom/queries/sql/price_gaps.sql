-- uses: bounded_forward_fill
SELECT
    symbol,
    min(date) AS gap_start,
    max(date) AS gap_end,
    count(*)::INTEGER AS n_days,
    count(*) > 5 AS too_long,
    max(date) = (SELECT max(date) FROM trading_days) AS still_open
FROM bounded_forward_fill
JOIN trading_days USING (date)
WHERE age > 0
GROUP BY symbol, day - age
