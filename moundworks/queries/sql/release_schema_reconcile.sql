WITH inferred AS (
    SELECT column_name, count(field) AS n_values, count(*) - count(field) AS n_empty,
           CASE WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'number'
                WHEN bool_and(regexp_full_match(field, '\d{4}-\d\d-\d\d')) THEN 'date'
                WHEN bool_and(regexp_full_match(field, '\d{4}-\d\d-\d\dT[\d:.]+Z?')) THEN 'timestamp'
                ELSE 'text' END AS inferred_kind
    FROM {{release_fields}}
    GROUP BY column_name
)
SELECT column_name, inferred_kind,
       CASE WHEN column_type IN ('INTEGER', 'BIGINT') THEN 'integer'
            WHEN column_type = 'DOUBLE' THEN 'number'
            WHEN column_type = 'VARCHAR' THEN 'text'
            ELSE lower(regexp_extract(column_type, '[A-Z]+')) END AS canonical_kind,
       inferred_kind <> canonical_kind AS differs, n_values, n_empty
FROM inferred JOIN (DESCRIBE pitch_history) USING (column_name)
