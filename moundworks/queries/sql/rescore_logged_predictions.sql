WITH to_score AS (SELECT * FROM {{logged_predictions}} WHERE error IS NOT NULL)
SELECT model_version, count(*) AS n_labelled, avg(predicted_run_value) AS mean_logged,
       avg(prediction) AS mean_champion, avg(abs(prediction - predicted_run_value)) AS mean_abs_shift,
       max(abs(prediction - predicted_run_value)) AS max_abs_shift, sqrt(avg(error ^ 2)) AS rmse_logged,
       sqrt(avg((actual_run_value - prediction) ^ 2)) AS rmse_champion
FROM {{tree_predictions}}
WHERE alias = 'champion'
GROUP BY ALL
