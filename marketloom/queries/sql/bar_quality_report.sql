WITH marked AS (
    SELECT *, min(fetched_at) OVER bar < max(fetched_at) OVER bar AS refetched
    FROM price_bars
    WINDOW bar AS (PARTITION BY symbol, date)
)
SELECT
    symbol,
    count(*) AS n_rows,
    count(*) - count(DISTINCT (date, fetched_at)) AS n_repeats,
    count(DISTINCT date) FILTER (refetched) AS n_refetched_days,
    count(*) FILTER (date IS NULL OR date < DATE '2010-01-01') AS n_bad_dates,
    count(*) FILTER (
        date >= DATE '2010-01-01' AND timezone('UTC', fetched_at)::DATE > date
    ) AS n_late,
    count(*) FILTER (adj_close IS NULL OR NOT isfinite(adj_close)) AS n_missing,
    count(*) FILTER (isfinite(adj_close) AND adj_close <= 0) AS n_not_positive,
    count(*) FILTER (isfinite(high) AND isfinite(low) AND high < low) AS n_bad_range
FROM marked
GROUP BY symbol
