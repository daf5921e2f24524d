-- uses: scored_pairs
WITH named AS (
    SELECT * FROM scored_pairs WHERE model_name IS NOT NULL AND version IS NOT NULL
)
SELECT
    universe,
    a.model_name AS model_a,
    a.version AS version_a,
    b.model_name AS model_b,
    b.version AS version_b,
    count(*) AS n_common,
    avg(abs(a.error)) AS mae_a,
    avg(abs(b.error)) AS mae_b,
    count(*) FILTER (abs(a.error) < abs(b.error)) AS wins_a,
    count(*) FILTER (abs(b.error) < abs(a.error)) AS wins_b
FROM named a
JOIN named b USING (universe, date, symbol)
WHERE [a.model_name, a.version] < [b.model_name, b.version]
GROUP BY ALL
