SELECT row_number() OVER (ORDER BY avg(predicted_run_value), pitcher_id, pitcher_name)::INT AS place,
       pitcher_id, pitcher_name, count(*) AS fastballs, avg(predicted_run_value) AS mean_predicted
FROM {{champion_predictions}}
GROUP BY pitcher_id, pitcher_name
HAVING fastballs >= 250
QUALIFY place <= 20
