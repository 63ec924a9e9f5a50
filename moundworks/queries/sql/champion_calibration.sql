WITH prediction_log AS (
    SELECT alias AS model_version, prediction AS predicted_run_value, pitch_rv AS actual_run_value,
           NULL::TIMESTAMP AS scored_at
    FROM {{season_predictions}}
    WHERE alias = 'champion' AND len(gaps) = 0
)
SELECT * EXCLUDE model_version FROM {{calibration_deciles}}
