-- Two rows for each comparison of a day with the one before: one for either day that is `counted_on`.
SELECT *, unnest([window_day, previous_day]) AS counted_on, unnest([true, false]) AS is_now
FROM (
    SELECT *, lag(window_day) OVER (PARTITION BY model_version, slice_name ORDER BY window_day) AS previous_day
    FROM (SELECT DISTINCT window_day, model_version, slice_name FROM {{sliced_predictions}})
)
WHERE previous_day IS NOT NULL
