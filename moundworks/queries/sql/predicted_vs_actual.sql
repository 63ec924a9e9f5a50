SELECT model_version, actual_run_value, floor(predicted_run_value * 1000)::BIGINT AS prediction_cell,
       count(*) AS pitches, avg(predicted_run_value) AS mean_predicted
FROM {{logged_predictions}}
WHERE error IS NOT NULL
GROUP BY ALL
