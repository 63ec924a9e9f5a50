SELECT game_pk, at_bat_index, pitch_number, pitch_type, release_speed, pitch_rv, file_path
FROM {{silver_from_feeds}}
WHERE file_path IN (
    SELECT last(file_path ORDER BY file_modification_time, file_path)
    FROM {{bronze_files}}
    WHERE game_pk IS NOT NULL
    GROUP BY game_pk
)
