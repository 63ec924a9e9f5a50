SELECT * REPLACE (
    TRY(season::INT) AS season, TRY(game_date::DATE) AS game_date, TRY(game_pk::BIGINT) AS game_pk,
    TRY(away_team_id::BIGINT) AS away_team_id, TRY(home_team_id::BIGINT) AS home_team_id,
    TRY(at_bat_index::INT) AS at_bat_index, TRY(inning::INT) AS inning,
    TRY(pitch_index::INT) AS pitch_index, TRY(pitch_number::INT) AS pitch_number,
    TRY(is_pitch::BOOL) AS is_pitch, TRY(is_in_play::BOOL) AS is_in_play,
    TRY(is_strike::BOOL) AS is_strike, TRY(is_ball::BOOL) AS is_ball,
    TRY(balls_count::INT) AS balls_count, TRY(strikes_count::INT) AS strikes_count,
    TRY(pre_balls_count::INT) AS pre_balls_count, TRY(pre_strikes_count::INT) AS pre_strikes_count,
    TRY(release_speed::DOUBLE) AS release_speed, TRY(end_speed::DOUBLE) AS end_speed,
    TRY(pfx_x::DOUBLE) AS pfx_x, TRY(pfx_z::DOUBLE) AS pfx_z,
    TRY(plate_x::DOUBLE) AS plate_x, TRY(plate_z::DOUBLE) AS plate_z,
    TRY(vx0::DOUBLE) AS vx0, TRY(vy0::DOUBLE) AS vy0, TRY(vz0::DOUBLE) AS vz0,
    TRY(ax::DOUBLE) AS ax, TRY(ay::DOUBLE) AS ay, TRY(az::DOUBLE) AS az,
    TRY(release_x::DOUBLE) AS release_x, TRY(release_z::DOUBLE) AS release_z,
    TRY(spin_rate::DOUBLE) AS spin_rate, TRY(spin_direction::DOUBLE) AS spin_direction,
    TRY(induced_vertical_break::DOUBLE) AS induced_vertical_break,
    TRY(horizontal_break::DOUBLE) AS horizontal_break, TRY(extension::DOUBLE) AS extension,
    TRY(pitcher_id::BIGINT) AS pitcher_id, TRY(batter_id::BIGINT) AS batter_id
)
FROM {{pitch_texts}}
