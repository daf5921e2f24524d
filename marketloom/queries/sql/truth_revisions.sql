-- uses: daily_returns
WITH old_bars AS (
    SELECT date, symbol, adj_close, dense_rank() OVER (ORDER BY date) AS day
    FROM price_bars
    WHERE symbol IS NOT NULL
        AND date >= DATE '2010-01-01'
        AND fetched_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY fetched_at DESC) = 1
),
published AS (
    SELECT today.date, today.symbol, today.adj_close AS close, earlier.adj_close AS prev_close
    FROM old_bars today
    JOIN old_bars earlier ON earlier.symbol = today.symbol AND earlier.day = today.day - 1
    WHERE isfinite(close / prev_close) AND close / prev_close > 0
)
SELECT
    date,
    symbol,
    CASE
        WHEN published.close IS NULL THEN 'added'
        WHEN latest.close IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    published.close AS old_close,
    latest.close AS new_close,
    ln(published.close / published.prev_close) AS old_log_ret,
    latest.log_ret AS new_log_ret
FROM published
FULL JOIN daily_returns latest USING (date, symbol)
WHERE date < DATE '2025-07-01'
    AND (published.close, published.prev_close) IS DISTINCT FROM (latest.close, latest.prev_close)
