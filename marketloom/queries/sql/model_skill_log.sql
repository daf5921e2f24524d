-- uses: model_skill_monthly
SELECT
    DATE '2025-11-14' AS run_date,
    universe,
    unnest(['mae', 'rmse', 'hit_rate'])
        || ':' || coalesce(replace(replace(model_name, '\', '\\'), ':', '\:'), '\N')
        || ':' || coalesce(replace(replace(version, '\', '\\'), ':', '\:'), '\N') AS metric,
    unnest([mae, rmse, hit_rate]) AS value,
    strftime(month, '%Y-%m') AS "window",
    TIMESTAMPTZ '2025-11-14 23:00:00+00' AS run_timestamp
FROM model_skill_monthly
