WITH errors AS (
    SELECT struct_pack(window_day, model_version, slice_name) AS part, actual_run_value AS actual, error
    FROM {{sliced_predictions}}
)
SELECT part.*, n_labelled, n_rows - n_labelled AS n_unlabelled, rmse, mae, r2 FROM {{error_metrics}}
