SELECT
    universe,
    date,
    coalesce(sum(in_truth), 0)::BIGINT AS truth_rows,
    coalesce(sum(in_membership), 0)::BIGINT AS membership_rows,
    count(in_truth * in_membership) AS matched_symbols,
    count(*) FILTER (in_membership IS NULL) AS truth_only_symbols,
    count(*) FILTER (in_truth IS NULL) AS membership_only_symbols,
    coalesce(sum(in_truth * in_membership), 0)::BIGINT AS view_rows
FROM (
    SELECT date, universe, symbol, count(*) AS in_truth FROM stored_truth GROUP BY ALL
)
FULL JOIN (
    SELECT date, universe, symbol, count(*) AS in_membership FROM stored_membership GROUP BY ALL
) USING (date, universe, symbol)
WHERE date IS NOT NULL AND universe IS NOT NULL AND symbol IS NOT NULL
GROUP BY ALL
