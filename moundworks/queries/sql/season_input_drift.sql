-- The drift between two days, each of which holds a whole season.
WITH prediction_log AS (
    SELECT *, make_timestamp(season, 1, 1, 0, 0, 0) AS scored_at, '' AS model_version,
           0e0 AS predicted_run_value, 0e0 AS actual_run_value
    FROM {{fastballs}}
    WHERE season IN (2024, 2025)
)
SELECT slice_name, column_name, n_values, n_previous, delta_mean, ks, n_bins, psi
FROM {{numeric_drift}} JOIN {{numeric_drift_psi}} USING (slice_name, column_name)
WHERE column_name NOT IN ('predicted_run_value', 'actual_run_value')
