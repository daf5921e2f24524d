-- uses: equal_weight_index, point_in_time_truth
WITH today AS (
    SELECT universe, year(date) AS year, count(*) AS days, product(1 + mean_ret) AS growth
    FROM equal_weight_index
    GROUP BY ALL
),
timeline AS (
    SELECT universe, year(date) AS year, count(*) AS days, product(1 + mean_ret) AS growth
    FROM (SELECT universe, date, avg(arith_ret) AS mean_ret FROM point_in_time_truth GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    universe,
    year::INTEGER AS year,
    coalesce(today.days, 0) AS current_days,
    coalesce(timeline.days, 0) AS timeline_days,
    today.growth AS current_growth,
    timeline.growth AS timeline_growth,
    today.growth / timeline.growth AS ratio
FROM today
FULL JOIN timeline USING (universe, year)
