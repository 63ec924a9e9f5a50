SELECT window_day, model_version, slice_name, n_rows, mean_value AS mean_predicted, previous_day, delta_mean, ks
FROM {{monitor_refresh_stream}}
WHERE column_name = 'predicted_run_value'
