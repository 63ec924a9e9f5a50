SELECT season, column_name, count(*) AS fastballs, count(*) FILTER (len(gaps) = 0) AS complete_rows,
       count(*) FILTER (list_contains(null_columns, column_name)) AS n_null,
       count(*) FILTER (list_contains(nan_columns, column_name)) AS n_nan,
       count(*) FILTER (gaps = [column_name]) AS n_only
FROM (SELECT *, unnest(modelled) AS column_name FROM {{fastballs}})
GROUP BY ALL
