-- The numeric values of both days of each comparison.
SELECT struct_pack(window_day, model_version, slice_name, column_name, previous_day) AS comparison, is_now, measured
FROM {{compared_days}}
JOIN (SELECT * RENAME (window_day AS counted_on) FROM {{monitored_numbers}})
    USING (counted_on, model_version, slice_name)
