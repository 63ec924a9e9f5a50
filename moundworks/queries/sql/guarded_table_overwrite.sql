SELECT attempt, outcome, (SELECT count(*) FROM pitch_history WHERE season = held) AS table_rows, table_columns
FROM (VALUES (1, 'created', 2024, 26), (2, 'refused', 2024, 26), (3, 'replaced', 2025, 8))
    AS attempts (attempt, outcome, held, table_columns)
