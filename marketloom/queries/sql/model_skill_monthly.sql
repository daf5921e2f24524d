-- uses: scored_pairs
SELECT
    universe,
    model_name,
    version,
    date_trunc('month', date)::DATE AS month,
    count(*) AS n_pairs,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse,
    avg((sign(pred_log_ret) = sign(log_ret))::INTEGER) AS hit_rate
FROM scored_pairs
GROUP BY ALL
