-- uses: current_bars, trading_days
WITH grid AS (
    SELECT symbol, unnest((SELECT list(date) FROM trading_days)) AS date
    FROM (SELECT DISTINCT symbol FROM current_bars)
),
filled AS (
    SELECT
        date,
        symbol,
        adj_close AS close,
        last_value(adj_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS carried
    FROM grid
    LEFT JOIN current_bars USING (symbol, date)
),
ratios AS (
    SELECT
        *,
        carried / lag(carried) OVER history AS carried_growth,
        close / lag(close) OVER history AS growth
    FROM filled
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT
    date,
    symbol,
    close,
    if(isfinite(carried_growth), carried_growth - 1, NULL) AS arith_ret,
    if(isfinite(growth) AND growth > 0, ln(growth), NULL) AS log_ret
FROM ratios
