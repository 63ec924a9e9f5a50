WITH checked AS (
    SELECT version_number, input_names,
           list_sort(list_distinct(list_filter(input_names, lambda name: NOT list_contains(present, name))))
               AS missing_inputs,
           CASE WHEN len(input_names) = 0 THEN 'no_signature'
                WHEN len(missing_inputs) > 0 THEN 'missing_inputs' ELSE 'ok' END AS status
    FROM (SELECT *, (SELECT list(column_name) FROM (DESCRIBE pitch_history)) AS present FROM model_versions)
), to_score AS (
    SELECT gaps FROM {{fastballs}} WHERE season = 2025
)
SELECT version_number, status, missing_inputs, (SELECT count(*) FROM to_score) AS rows_to_score,
       CASE WHEN status = 'ok' THEN (SELECT count(*) FROM to_score WHERE NOT list_has_any(gaps, input_names)) END
           AS rows_with_all_inputs
FROM checked
