-- uses: trading_days
SELECT DISTINCT date, universe, symbol
FROM membership_spans
JOIN trading_days ON valid_from <= date AND date < coalesce(valid_to, DATE 'infinity')
WHERE universe IS NOT NULL AND symbol IS NOT NULL
