SELECT game_pk, at_bat_index, pitch_number, season, game_date, pitcher_id, pitcher_name, pitch_type, p_throws,
       stand, release_speed, spin_rate, spin_direction, pfx_x, pfx_z, pfx_x_hnorm, release_x, release_x_hnorm,
       release_z, extension, plate_x, plate_z, vx0, vy0, vz0, ax, ay, az, vaa, pitch_rv, is_whiff, call_code,
       call_description, pitch_description, play_event, play_event_type, pre_balls_count, pre_strikes_count,
       file_path, file_batch_time
FROM {{derived_pitches}}
WHERE len(failed_rules) = 0
