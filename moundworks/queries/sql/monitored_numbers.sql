-- One row per prediction, slice and numeric column, with NaN as null.
SELECT window_day, model_version, slice_name, column_name, if(isnan(measured), NULL, measured) AS measured
FROM {{sliced_predictions}}
UNPIVOT INCLUDE NULLS (measured FOR column_name IN (
    release_speed, spin_rate, spin_direction, pfx_x_hnorm, pfx_z, release_x_hnorm, release_z, extension, vaa,
    predicted_run_value, actual_run_value
))
