-- uses: full_backfill
SELECT *, 'replaced' AS outcome
FROM full_backfill SEMI JOIN stored_truth USING (date, universe, symbol)
UNION ALL
SELECT *, 'inserted'
FROM full_backfill ANTI JOIN stored_truth USING (date, universe, symbol)
UNION ALL
SELECT *, 'kept'
FROM stored_truth ANTI JOIN full_backfill USING (date, universe, symbol)
