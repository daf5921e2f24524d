SELECT date, universe, symbol
FROM stored_truth
WHERE date IS NOT NULL AND universe IS NOT NULL AND symbol IS NOT NULL
EXCEPT
SELECT date, universe, symbol
FROM stored_membership
