WITH errors AS (SELECT model_version AS part, actual_run_value AS actual, error FROM {{logged_predictions}})
SELECT part AS model_version, n_rows, n_labelled, rmse, mae, r2 FROM {{error_metrics}}
