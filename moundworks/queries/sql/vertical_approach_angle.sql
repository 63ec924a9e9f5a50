SELECT file_path, game_pk, at_bat_index, pitch_index, vaa FROM {{derived_pitches}}
