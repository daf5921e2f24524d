WITH arrivals AS (
    SELECT DISTINCT symbol, date, timezone('UTC', fetched_at) AS landed
    FROM price_bars
    WHERE symbol IS NOT NULL AND date >= DATE '2010-01-01'
)
SELECT
    timezone('UTC', date_trunc('hour', landed)) AS hour_start,
    count(*) AS n_bars,
    count(DISTINCT symbol) AS n_symbols,
    count(*) FILTER (landed::DATE > date) AS n_late,
    max(landed::DATE - date)::INTEGER AS max_delay_days
FROM arrivals
GROUP BY ALL
