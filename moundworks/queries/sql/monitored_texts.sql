-- How often each value of each text column occurs per day, version and slice.
SELECT window_day, model_version, slice_name, column_name, category, count(*) AS n
FROM {{sliced_predictions}}
UNPIVOT INCLUDE NULLS (category FOR column_name IN (pitch_type, p_throws, stand, pitcher_name, model_alias))
GROUP BY ALL
