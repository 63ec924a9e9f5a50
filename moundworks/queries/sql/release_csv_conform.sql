SELECT TRY(f['game_pk']::BIGINT) AS game_pk, TRY(f['at_bat_index']::INT) AS at_bat_index,
       TRY(f['pitch_number']::INT) AS pitch_number, TRY(f['season']::INT) AS season,
       TRY(f['game_date']::DATE) AS game_date, TRY(f['pitcher_id']::BIGINT) AS pitcher_id,
       f['pitcher_name'] AS pitcher_name, f['pitch_type'] AS pitch_type,
       TRY(f['release_speed']::DOUBLE) AS release_speed, TRY(f['spin_rate']::DOUBLE) AS spin_rate,
       TRY(f['spin_direction']::DOUBLE) AS spin_direction, TRY(f['pfx_x_hnorm']::DOUBLE) AS pfx_x_hnorm,
       TRY(f['pfx_z']::DOUBLE) AS pfx_z, TRY(f['release_x_hnorm']::DOUBLE) AS release_x_hnorm,
       TRY(f['release_z']::DOUBLE) AS release_z, TRY(f['extension']::DOUBLE) AS extension,
       TRY(f['vaa']::DOUBLE) AS vaa, f['p_throws'] AS p_throws, f['stand'] AS stand,
       TRY(f['pitch_rv']::DECIMAL(3, 3)) AS pitch_rv,
       TRY(f['plate_x']::DOUBLE) AS plate_x, TRY(f['plate_z']::DOUBLE) AS plate_z,
       TRY(f['pre_balls_count']::INT) AS pre_balls_count, TRY(f['pre_strikes_count']::INT) AS pre_strikes_count,
       f['file_path'] AS file_path, TRY(f['file_batch_time']::TIMESTAMPTZ) AS file_batch_time
FROM (
    SELECT map_from_entries(list((column_name, field))) AS f
    FROM {{release_fields}}
    GROUP BY file_name, line_number
)
