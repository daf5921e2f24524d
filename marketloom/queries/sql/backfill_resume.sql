-- uses: membership_backfill
WITH earlier AS (
    SELECT 'truth' AS table_name, date, universe, symbol FROM stored_truth
    UNION ALL
    SELECT 'universe_membership', date, universe, symbol FROM stored_membership
),
due AS (
    SELECT unnest(['truth', 'universe_membership']) AS table_name, * FROM membership_backfill
),
counted AS (
    SELECT table_name, universe, count(*) - count(found) AS n_appended, count(found) AS n_skipped
    FROM due
    LEFT JOIN (
        SELECT DISTINCT *, true AS found FROM earlier
    ) USING (table_name, date, universe, symbol)
    GROUP BY ALL
)
SELECT counted.*, n_appended + coalesce(n_before, 0) AS n_rows_after
FROM counted
LEFT JOIN (
    SELECT table_name, universe, count(*) AS n_before FROM earlier GROUP BY ALL
) USING (table_name, universe)
