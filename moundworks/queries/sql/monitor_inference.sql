WITH covered AS (
    SELECT * FROM prediction_log
    WHERE scored_at >= (SELECT max(scored_at) FROM prediction_log) - INTERVAL 720 HOURS
)
SELECT * FROM (
    WITH prediction_log AS (SELECT * FROM covered)
    SELECT window_day, model_version, slice_name, ':table' AS column_name, 'INPUT' AS log_type, n_rows, n_labelled,
           mean_value AS mean_predicted, rmse, mae, r2,
           lag(window_day) OVER (PARTITION BY model_version, slice_name ORDER BY window_day) AS previous_day
    FROM {{daily_quality}} JOIN {{numeric_profile}} AS profile USING (window_day, model_version, slice_name)
    WHERE profile.column_name = 'predicted_run_value'
)
