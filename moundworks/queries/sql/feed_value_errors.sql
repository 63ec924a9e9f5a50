WITH counted AS (
    SELECT file_path, 1 AS sign, count(COLUMNS(* EXCLUDE file_path)) FROM {{pitch_texts}} GROUP BY file_path
    UNION ALL
    SELECT file_path, -1, count(COLUMNS(* EXCLUDE file_path)) FROM {{flatten_pitch_events}} GROUP BY file_path
)
SELECT file_path, column_name, sum(sign * n)::BIGINT AS n_bad
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (file_path, sign)) INTO NAME column_name VALUE n)
GROUP BY ALL
HAVING n_bad > 0
UNION ALL
SELECT file_path, ':document', 1 FROM {{game_documents}} WHERE game IS NULL
