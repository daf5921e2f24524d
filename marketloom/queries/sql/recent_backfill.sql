-- uses: current_bars
WITH paired AS (
    SELECT date, symbol, close, close / lag(close) OVER history AS growth
    FROM current_bars
    WHERE symbol IN (SELECT symbol FROM constituents WHERE universe = 'SP500')
        AND regexp_full_match(symbol, '\pL+')
        AND date BETWEEN DATE '2025-10-01' AND DATE '2025-11-14'
        AND close IS NOT NULL
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
    QUALIFY row_number() OVER history > 1
)
SELECT
    date,
    'SP500' AS universe,
    symbol,
    close,
    if(isfinite(growth), growth - 1, NULL) AS arith_ret,
    if(isfinite(growth) AND growth > 0, ln(growth), NULL) AS log_ret
FROM paired
