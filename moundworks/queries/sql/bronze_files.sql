-- The bronze table without its documents and run stamps.
SELECT file_path, split_part(file_path, '/', -1) AS file_name, strlen(body) AS file_size,
       file_modification_time, game IS NOT NULL AS is_valid, TRY_CAST(game ->> 'gamePk' AS BIGINT) AS game_pk
FROM {{game_documents}}
WHERE regexp_matches(body, '\S')
