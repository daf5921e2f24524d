-- uses: full_backfill
SELECT date, universe, symbol
FROM full_backfill
