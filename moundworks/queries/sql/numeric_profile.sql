SELECT window_day, model_version, slice_name, column_name, count(*) AS n_rows,
       count(*) - count(measured) AS n_null, count(DISTINCT measured) AS n_distinct,
       min(measured) AS min_value, max(measured) AS max_value, avg(measured) AS mean_value,
       stddev_samp(measured) AS std_value, quantile_cont(measured, 0.25) AS p25,
       quantile_cont(measured, 0.5) AS p50, quantile_cont(measured, 0.75) AS p75
FROM {{monitored_numbers}}
GROUP BY ALL
