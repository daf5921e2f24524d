-- uses: window_eligibility
SELECT universe, window_end, symbol
FROM window_eligibility
WHERE eligible
QUALIFY count(*) OVER (PARTITION BY universe, window_end) >= 3
