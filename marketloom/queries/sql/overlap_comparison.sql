-- uses: equal_weight_index
SELECT
    own.universe,
    date,
    own.level / first_value(own.level) OVER overlap AS rebased,
    benchmark.level / first_value(benchmark.level) OVER overlap AS benchmark_rebased,
    rebased / benchmark_rebased AS ratio
FROM equal_weight_index own
JOIN equal_weight_index benchmark USING (date)
WHERE own.universe <> 'SP500' AND benchmark.universe = 'SP500'
WINDOW overlap AS (PARTITION BY own.universe ORDER BY date)
