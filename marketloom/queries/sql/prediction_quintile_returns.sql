-- uses: scored_pairs
WITH placed AS (
    SELECT
        *,
        count(*) OVER one_day AS n,
        1 + 5 * (row_number() OVER (one_day ORDER BY pred_log_ret, symbol) - 1) // n AS quintile
    FROM scored_pairs
    WINDOW one_day AS (PARTITION BY universe, model_name, version, date)
),
baskets AS (
    SELECT universe, model_name, version, quintile, date, count(*) AS size, avg(arith_ret) AS earned
    FROM placed
    WHERE n >= 5
    GROUP BY ALL
)
SELECT
    universe,
    model_name,
    version,
    quintile::INTEGER AS quintile,
    count(*) AS n_days,
    sum(size)::BIGINT AS n_pairs,
    avg(earned) AS mean_ret
FROM baskets
GROUP BY ALL
