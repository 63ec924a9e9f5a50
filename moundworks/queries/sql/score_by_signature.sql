SELECT game_pk, at_bat_index, pitch_number, alias AS model_alias, version_number::VARCHAR AS model_version,
       prediction AS predicted_run_value, len(list_intersect(gaps, input_names))::INT AS missing_values
FROM {{season_predictions}}
