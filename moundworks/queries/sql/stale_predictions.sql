WITH newest AS (
    SELECT * FROM pitch_history QUALIFY file_batch_time = max(file_batch_time) OVER (PARTITION BY game_pk)
), fresh AS (
    SELECT game_pk, at_bat_index, pitch_number, release_speed, spin_rate, spin_direction, pfx_x_hnorm, pfx_z,
           release_x_hnorm, release_z, extension, vaa, p_throws, stand
    FROM newest
    INTERSECT
    SELECT game_pk, at_bat_index, pitch_number, release_speed, spin_rate, spin_direction, pfx_x_hnorm, pfx_z,
           release_x_hnorm, release_z, extension, vaa, p_throws, stand
    FROM prediction_log
)
SELECT game_pk, at_bat_index, pitch_number, max(scored_at) AS last_scored_at,
       if(count(file_batch_time) > 0, 'corrected', 'withdrawn') AS reason
FROM prediction_log
ANTI JOIN fresh USING (game_pk, at_bat_index, pitch_number)
LEFT JOIN newest USING (game_pk, at_bat_index, pitch_number)
GROUP BY game_pk, at_bat_index, pitch_number
