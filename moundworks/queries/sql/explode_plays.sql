SELECT file_path, play_position::INT AS play_position,
       TRY_CAST(game_pk AS BIGINT) AS game_pk,
       TRY_CAST(play ->> '$.about.atBatIndex' AS INT) AS at_bat_index,
       TRY_CAST(play ->> '$.about.inning' AS INT) AS inning,
       TRY_CAST(play ->> '$.matchup.pitcher.id' AS BIGINT) AS pitcher_id,
       TRY_CAST(play ->> '$.matchup.batter.id' AS BIGINT) AS batter_id,
       play ->> '$.result.event' AS play_event,
       play ->> '$.result.eventType' AS play_event_type,
       coalesce(json_array_length(play, '$.playEvents'), 0)::INT AS n_events
FROM {{game_plays}}
