-- An edge is known exactly by the prediction at or before it and its remainder towards the next one.
WITH labelled AS (
    SELECT * FROM {{logged_predictions}} WHERE error IS NOT NULL
), positions AS (
    SELECT *, unnest(range(steps + 1)) * (len(sorted) - 1) AS scaled
    FROM (
        SELECT model_version, list_sort(list(predicted_run_value)) AS sorted,
               least(10, count(DISTINCT predicted_run_value)) AS steps
        FROM labelled
        GROUP BY ALL
    )
), edges AS (
    SELECT DISTINCT model_version, sorted[scaled // steps + 1] AS before,
           if(sorted[scaled // steps + 2] > before, scaled % steps, 0) AS remainder
    FROM positions
), bins AS (
    SELECT model_version, greatest(edges_below - 1, 0)::INT AS prediction_bin, count(*) AS pitches,
           avg(predicted_run_value) AS mean_predicted, avg(actual_run_value) AS mean_actual
    FROM (
        SELECT *, (
            SELECT count(*) FROM edges WHERE model_version = labelled.model_version AND before < predicted_run_value
        ) AS edges_below
        FROM labelled
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (low, high), low - if(low = high, 1e-6, 0) AS axis_lower, high + if(low = high, 1e-6, 0) AS axis_upper
FROM (
    SELECT *, min(least(mean_predicted, mean_actual)) OVER (PARTITION BY model_version) AS low,
           max(greatest(mean_predicted, mean_actual)) OVER (PARTITION BY model_version) AS high
    FROM bins
)
