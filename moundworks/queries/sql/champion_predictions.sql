-- The predictions table of 2025, without the time of scoring.
SELECT game_pk, at_bat_index, pitch_number, season, game_date, pitcher_id, pitcher_name, pitch_type,
       release_speed, spin_rate, spin_direction, pfx_x_hnorm, pfx_z, release_x_hnorm, release_z, extension, vaa,
       p_throws, stand, prediction AS predicted_run_value, pitch_rv AS actual_run_value, name AS model_name,
       version_number::VARCHAR AS model_version, alias AS model_alias
FROM {{season_predictions}}
WHERE alias = 'champion'
