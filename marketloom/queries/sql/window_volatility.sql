-- uses: centred_returns
SELECT
    window_end,
    symbol,
    count(log_ret)::INTEGER AS n_returns,
    sum(x * x) / 252 AS variance,
    sqrt(sum(x * x)) AS volatility
FROM centred_returns
GROUP BY ALL
