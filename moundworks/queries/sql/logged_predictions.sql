-- The prediction log with NaN as null in both values, each row's error, and its UTC day.
SELECT *, actual_run_value - predicted_run_value AS error, make_timestamp(epoch_us(scored_at))::DATE AS window_day
FROM (
    SELECT * REPLACE (
        if(isnan(predicted_run_value), NULL, predicted_run_value) AS predicted_run_value,
        if(isnan(actual_run_value), NULL, actual_run_value) AS actual_run_value
    )
    FROM prediction_log
)
