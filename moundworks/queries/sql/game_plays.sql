-- Every play as JSON, with the texts of its game.
WITH games AS MATERIALIZED (
    SELECT file_path,
           game ->> '$.gameData.game.season' AS season,
           game ->> '$.gameData.datetime.officialDate' AS game_date,
           game ->> '$.gamePk' AS game_pk,
           game -> '$.gameData.teams' AS teams,
           game -> '$.liveData.plays.allPlays[*]' AS plays
    FROM {{game_documents}}
)
SELECT * EXCLUDE plays, unnest(plays) AS play, generate_subscripts(plays, 1) - 1 AS play_position FROM games
