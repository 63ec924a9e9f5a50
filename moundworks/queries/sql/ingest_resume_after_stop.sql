WITH totals AS (
    SELECT count(*) FILTER (epoch(file_modification_time) < epoch(TIMESTAMP '2025-01-01')) AS early,
           count(*) AS files, (SELECT count(*) FROM {{silver_from_feeds}}) AS pitches
    FROM {{bronze_files}}
)
SELECT 1 AS run_number, early AS new_bronze_rows, 0 AS new_silver_rows, early AS bronze_rows, 0 AS silver_rows
FROM totals
UNION ALL SELECT 2, files - early, pitches, files, pitches FROM totals
UNION ALL SELECT 3, 0, 0, files, pitches FROM totals
