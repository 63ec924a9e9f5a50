SELECT season, pitcher_id, pitcher_name, count(*) AS fastballs, avg(predicted_run_value) AS mean_predicted,
       count(*) >= 250 AS qualified
FROM {{logged_predictions}}
GROUP BY ALL
