WITH to_score AS (SELECT * FROM {{silver_from_feeds}} WHERE season = 2025 AND pitch_type IN ('FF', 'SI'))
SELECT file_path, game_pk, at_bat_index, pitch_number, pitcher_id, pitch_type, prediction AS predicted_run_value,
       pitch_rv::DOUBLE AS actual_run_value, version_number::VARCHAR AS model_version
FROM {{tree_predictions}}
WHERE alias = 'champion'
