SELECT DISTINCT universe, symbol
FROM constituents
WHERE universe IS NOT NULL AND symbol IS NOT NULL
