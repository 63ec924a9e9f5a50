-- One row per line and column of the CSV export. Empty and lacking fields are null.
WITH lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number, parts[1] AS header
    FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS parts FROM release_files)
    WHERE file_name ILIKE '%.csv' AND NOT starts_with(file_name, '__MACOSX')
), fields AS (
    SELECT file_name, line_number, unnest(string_split(header, ',')) AS column_name,
           unnest(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS field
    FROM lines
    WHERE line_number > 1 AND trim(line) <> ''
)
SELECT file_name, line_number, column_name,
       nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS field
FROM fields
