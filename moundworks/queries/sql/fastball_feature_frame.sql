SELECT game_pk, at_bat_index, pitch_number, season, pitch_type, release_speed, spin_rate, spin_direction,
       pfx_x_hnorm, pfx_z, release_x_hnorm, release_z, extension, vaa, p_throws, stand, pitch_rv
FROM {{fastballs}}
WHERE len(gaps) = 0
