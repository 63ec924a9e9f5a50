WITH days AS (
    SELECT request_id, season, unnest(dates) AS day, generate_subscripts(dates, 1) AS day_position
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body -> '$.dates[*]' END AS dates FROM schedule_feeds)
), entries AS (
    SELECT request_id, season, day_position,
           unnest(day -> '$.games[*]') ->> 'gamePk' AS id,
           generate_subscripts(day -> '$.games[*]', 1) AS game_position
    FROM days
)
SELECT request_id, season,
       row_number() OVER (PARTITION BY request_id ORDER BY day_position, game_position)::INT AS list_position,
       TRY_CAST(id AS BIGINT) AS game_pk
FROM entries
WHERE regexp_full_match(id, '-?\d+') AND TRY_CAST(id AS BIGINT) <> 0
