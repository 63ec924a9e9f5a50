-- Every pitch of the raw files, with each value still as text.
SELECT season, game_date, game_pk,
       teams ->> '$.away.id' AS away_team_id, teams ->> '$.away.name' AS away_team_name,
       teams ->> '$.home.id' AS home_team_id, teams ->> '$.home.name' AS home_team_name,
       play ->> '$.about.atBatIndex' AS at_bat_index, play ->> '$.about.inning' AS inning,
       event ->> 'index' AS pitch_index, event ->> 'pitchNumber' AS pitch_number,
       event ->> 'isPitch' AS is_pitch,
       details ->> '$.call.code' AS call_code, details ->> '$.call.description' AS call_description,
       details ->> 'description' AS pitch_description, details ->> 'code' AS pitch_code,
       details ->> '$.type.code' AS pitch_type, details ->> '$.type.description' AS pitch_type_description,
       details ->> 'isInPlay' AS is_in_play, details ->> 'isStrike' AS is_strike,
       details ->> 'isBall' AS is_ball,
       event ->> '$.count.balls' AS balls_count, event ->> '$.count.strikes' AS strikes_count,
       event ->> '$.preCount.balls' AS pre_balls_count, event ->> '$.preCount.strikes' AS pre_strikes_count,
       tracked ->> 'startSpeed' AS release_speed, tracked ->> 'endSpeed' AS end_speed,
       flight ->> 'pfxX' AS pfx_x, flight ->> 'pfxZ' AS pfx_z,
       flight ->> 'pX' AS plate_x, flight ->> 'pZ' AS plate_z,
       flight ->> 'vX0' AS vx0, flight ->> 'vY0' AS vy0, flight ->> 'vZ0' AS vz0,
       flight ->> 'aX' AS ax, flight ->> 'aY' AS ay, flight ->> 'aZ' AS az,
       flight ->> 'x0' AS release_x, flight ->> 'z0' AS release_z,
       breaks ->> 'spinRate' AS spin_rate, breaks ->> 'spinDirection' AS spin_direction,
       breaks ->> 'breakVerticalInduced' AS induced_vertical_break,
       breaks ->> 'breakHorizontal' AS horizontal_break,
       tracked ->> 'extension' AS extension,
       play ->> '$.result.event' AS play_event, play ->> '$.result.eventType' AS play_event_type,
       matchup ->> '$.pitcher.id' AS pitcher_id, matchup ->> '$.pitcher.fullName' AS pitcher_name,
       matchup ->> '$.pitchHand.code' AS p_throws,
       matchup ->> '$.batter.id' AS batter_id, matchup ->> '$.batter.fullName' AS batter_name,
       matchup ->> '$.batSide.code' AS stand,
       file_path
FROM (
    SELECT *, play -> 'matchup' AS matchup, event -> 'details' AS details, event -> 'pitchData' AS tracked,
           event -> '$.pitchData.coordinates' AS flight, event -> '$.pitchData.breaks' AS breaks
    FROM (SELECT *, unnest(play -> '$.playEvents[*]') AS event FROM {{game_plays}})
)
WHERE (event ->> 'isPitch') = 'true'
