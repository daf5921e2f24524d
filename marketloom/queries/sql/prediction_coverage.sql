-- uses: listed_members, daily_returns, latest_predictions
SELECT
    universe,
    model_name,
    version,
    date,
    count(*) AS n_predicted,
    coalesce(any_value(size), 0) AS n_members,
    count(listed_members.symbol) AS n_covered,
    count(log_ret) AS n_realised,
    n_covered / any_value(size) AS coverage
FROM latest_predictions
LEFT JOIN listed_members USING (universe, symbol)
LEFT JOIN daily_returns USING (date, symbol)
LEFT JOIN (SELECT universe, count(*) AS size FROM listed_members GROUP BY ALL) USING (universe)
GROUP BY universe, model_name, version, date
