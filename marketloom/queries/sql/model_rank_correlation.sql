-- uses: scored_pairs
WITH ranked AS (
    SELECT
        *,
        rank() OVER (one_day ORDER BY pred_log_ret)
            - rank() OVER (one_day ORDER BY pred_log_ret DESC) AS predicted,
        rank() OVER (one_day ORDER BY close / prev_close)
            - rank() OVER (one_day ORDER BY close / prev_close DESC) AS realised
    FROM scored_pairs
    WINDOW one_day AS (PARTITION BY universe, model_name, version, date)
)
-- Rank from below less rank from above is twice the mean rank's distance from the middle.
SELECT
    universe,
    model_name,
    version,
    date,
    count(*) AS n_pairs,
    round(
        sum(predicted * realised) / nullif(sqrt(sum(predicted ** 2) * sum(realised ** 2)), 0), 9
    ) AS rank_corr
FROM ranked
GROUP BY ALL
HAVING count(*) >= 3
