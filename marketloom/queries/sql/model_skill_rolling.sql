-- uses: scored_pairs, trading_days
WITH numbered AS (
    SELECT * FROM scored_pairs JOIN trading_days USING (date)
)
SELECT
    today.universe,
    today.model_name,
    today.version,
    today.date,
    count(DISTINCT past.date) AS n_days,
    count(*) AS n_pairs,
    sqrt(avg(error * error)) AS rmse,
    rmse / nullif(sqrt(avg(log_ret * log_ret)), 0) AS relative_rmse
FROM (SELECT DISTINCT universe, model_name, version, date, day FROM numbered) today
JOIN numbered past
    ON past.universe = today.universe
    AND past.model_name IS NOT DISTINCT FROM today.model_name
    AND past.version IS NOT DISTINCT FROM today.version
    AND past.day BETWEEN today.day - 20 AND today.day
GROUP BY today.universe, today.model_name, today.version, today.date
