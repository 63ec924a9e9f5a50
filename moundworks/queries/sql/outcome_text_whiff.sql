SELECT file_path, game_pk, at_bat_index, pitch_index, call_text, play_text, is_whiff FROM {{derived_pitches}}
