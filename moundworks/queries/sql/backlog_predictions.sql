-- The champion's predictions for pitches that the log has no usable prediction for.
SELECT * FROM {{champion_predictions}}
ANTI JOIN (SELECT * FROM prediction_log WHERE NOT isnan(predicted_run_value))
    USING (game_pk, at_bat_index, pitch_number)
