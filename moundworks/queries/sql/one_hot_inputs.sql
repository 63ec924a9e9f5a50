WITH categories AS (
    SELECT list_sort(list(DISTINCT p_throws)) AS hands, list_sort(list(DISTINCT stand)) AS sides
    FROM {{fastball_feature_frame}}
    WHERE season = 2024
)
SELECT game_pk, at_bat_index, pitch_number,
       list_transform((SELECT hands FROM categories), lambda hand: if(hand = p_throws, 1, 0)) AS p_throws_flags,
       list_transform((SELECT sides FROM categories), lambda side: if(side = stand, 1, 0)) AS stand_flags,
       release_speed, spin_rate, spin_direction, pfx_x_hnorm, pfx_z, release_x_hnorm, release_z, extension, vaa
FROM {{fastballs}}
WHERE season = 2025
