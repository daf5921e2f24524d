WITH cleaned AS (
    SELECT
        date,
        universe,
        symbol,
        if(isfinite(close), close, NULL) AS close,
        if(isfinite(arith_ret), arith_ret, NULL) AS arith_ret,
        if(isfinite(log_ret), log_ret, NULL) AS log_ret
    FROM stored_truth
    WHERE date IS NOT NULL AND universe IS NOT NULL AND symbol IS NOT NULL
),
variants AS (
    SELECT *, count(*) AS repeats FROM cleaned GROUP BY ALL
)
SELECT
    * EXCLUDE (repeats),
    (sum(repeats) OVER copies)::BIGINT AS n_copies,
    count(*) OVER copies > 1 AS conflicting
FROM variants
WINDOW copies AS (PARTITION BY date, universe, symbol)
QUALIFY row_number() OVER (
    copies ORDER BY
        list_count([close, arith_ret, log_ret]) DESC,
        close DESC NULLS LAST,
        arith_ret DESC NULLS LAST,
        log_ret DESC NULLS LAST
) = 1
