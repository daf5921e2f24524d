-- uses: adjusted_bars, listed_members
SELECT universe, date, symbol, open, high, low, close, volume
FROM listed_members
JOIN adjusted_bars USING (symbol)
WHERE date >= DATE '2011-01-01' AND date < DATE '2025-11-14'
