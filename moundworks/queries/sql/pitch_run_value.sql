SELECT file_path, game_pk, at_bat_index, pitch_index, pitch_rv FROM {{derived_pitches}}
