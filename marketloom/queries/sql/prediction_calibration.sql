-- uses: scored_pairs
WITH lines AS (
    SELECT
        model_name,
        version,
        count(*) AS n_train,
        regr_intercept(log_ret, pred_log_ret) AS intercept,
        regr_slope(log_ret, pred_log_ret) AS slope
    FROM scored_pairs
    WHERE date < DATE '2025-10-01' AND model_name IS NOT NULL AND version IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT pred_log_ret) >= 2
)
SELECT
    model_name,
    version,
    n_train,
    count(error) AS n_test,
    intercept,
    slope,
    sqrt(avg(error ** 2)) AS raw_rmse,
    sqrt(avg((intercept + slope * pred_log_ret - log_ret) ** 2)) AS calibrated_rmse
FROM lines
LEFT JOIN (SELECT * FROM scored_pairs WHERE date >= DATE '2025-10-01') USING (model_name, version)
GROUP BY model_name, version, n_train, intercept, slope
