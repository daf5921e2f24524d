-- uses: scored_pairs
SELECT
    universe,
    model_name,
    version,
    date,
    count(*) AS n_pairs,
    avg(abs(error)) AS mae,
    count(*) FILTER (sign(pred_log_ret) = sign(log_ret)) AS n_hits
FROM scored_pairs
GROUP BY ALL
