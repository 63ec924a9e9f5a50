SELECT file_path, game_pk, at_bat_index, pitch_index, pitch_type, release_speed, spin_rate, pfx_x, pfx_z,
       extension, p_throws, stand
FROM {{derived_pitches}}
WHERE len(failed_rules) = 0
