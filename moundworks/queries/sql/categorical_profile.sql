SELECT window_day, model_version, slice_name, column_name, sum(n)::BIGINT AS n_rows,
       sum(if(category IS NULL, n, 0))::BIGINT AS n_null, count(category) AS n_distinct,
       first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_value,
       max(if(category IS NULL, 0, n)) AS top_count
FROM {{monitored_texts}}
GROUP BY ALL
