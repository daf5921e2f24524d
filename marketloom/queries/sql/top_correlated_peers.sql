-- uses: window_covariance
WITH both_ways AS (
    SELECT *, unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer
    FROM window_covariance
    WHERE symbol_a <> symbol_b
)
SELECT
    universe,
    window_end,
    symbol,
    row_number() OVER (
        PARTITION BY universe, window_end, symbol ORDER BY round(correlation, 13) DESC, peer
    )::INTEGER AS position,
    peer,
    correlation
FROM both_ways
QUALIFY position <= 5
