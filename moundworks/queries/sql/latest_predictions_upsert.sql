SELECT DISTINCT ON (game_pk, at_bat_index, pitch_number)
       game_pk, at_bat_index, pitch_number, model_version, scored_at, predicted_run_value, actual_run_value
FROM {{logged_predictions}}
ORDER BY scored_at DESC, model_version::HUGEINT DESC, predicted_run_value DESC NULLS LAST,
         actual_run_value DESC NULLS LAST
