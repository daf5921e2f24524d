-- uses: prediction_index, trading_days
SELECT
    symbol,
    coalesce(
        (SELECT max(date) FROM trading_days WHERE date < first_date),
        greatest(first_date - 10, DATE '0001-01-01')
    ) AS fetch_from,
    least(last_date + 1, DATE '9999-12-31') AS fetch_until
FROM (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date
    FROM prediction_index
    WHERE date IS NOT NULL AND symbol IS NOT NULL
    GROUP BY symbol
)
