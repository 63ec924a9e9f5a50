SELECT file_path, game_pk, at_bat_index, pitch_index, p_throws, pfx_x_hnorm, release_x_hnorm
FROM {{derived_pitches}}
