WITH keys AS (
    SELECT game_pk, at_bat_index, pitch_number, file_batch_time,
           dense_rank() OVER (PARTITION BY game_pk ORDER BY file_batch_time) AS load_number,
           list_sort(list(DISTINCT content)) AS contents
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (file_path, file_batch_time))) AS content FROM pitch_history)
    GROUP BY game_pk, at_bat_index, pitch_number, file_batch_time
), replaced AS (
    SELECT game_pk, at_bat_index, pitch_number, load_number + 1 AS load_number, contents AS earlier FROM keys
)
SELECT game_pk, at_bat_index, pitch_number, loads.file_batch_time,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN contents IS NULL THEN 'delete' ELSE 'update' END
           AS change_type
FROM keys
FULL JOIN replaced USING (game_pk, at_bat_index, pitch_number, load_number)
JOIN (SELECT DISTINCT game_pk, load_number, file_batch_time FROM keys) AS loads USING (game_pk, load_number)
WHERE contents IS DISTINCT FROM earlier
