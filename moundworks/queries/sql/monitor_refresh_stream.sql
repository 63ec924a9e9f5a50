SELECT window_day, model_version, slice_name, column_name, n_rows, n_null, min_value, max_value, mean_value,
       previous_day, delta_mean, ks
FROM {{numeric_profile}} LEFT JOIN {{numeric_drift}} USING (window_day, model_version, slice_name, column_name)
