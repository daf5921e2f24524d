-- uses: window_covariance, shrinkage_intensity
SELECT
    universe,
    window_end,
    symbol_a,
    symbol_b,
    (1 - intensity) * covariance + if(symbol_a = symbol_b, intensity * mean_variance, 0)
        AS shrunk_covariance
FROM window_covariance
JOIN shrinkage_intensity USING (universe, window_end)
