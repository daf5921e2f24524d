-- uses: window_eligibility
SELECT
    universe,
    window_index::INTEGER AS window_index,
    window_start,
    window_end,
    count(*) AS n_members,
    count(*) FILTER (n_observed >= 227) AS n_covered,
    count(*) FILTER (eligible) AS n_eligible,
    n_eligible >= 200 AS meets_floor,
    n_eligible >= 3 AS analysed
FROM window_eligibility
JOIN (
    SELECT window_index, window_end, min(date) AS window_start FROM window_days GROUP BY ALL
) USING (window_end)
GROUP BY universe, window_index, window_start, window_end
