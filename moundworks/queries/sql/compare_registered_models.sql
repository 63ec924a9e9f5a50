WITH scored AS (
    SELECT *, alias AS model_alias, unnest(['all', pitch_type]) AS slice_name,
           max(prediction) FILTER (alias = 'champion') OVER (PARTITION BY row_id) AS champion
    FROM {{season_predictions}}
    WHERE len(gaps) = 0
), errors AS (
    SELECT struct_pack(model_alias, slice_name, version_number) AS part, pitch_rv AS actual,
           pitch_rv - prediction AS error, abs(prediction - champion) AS gap
    FROM scored
)
SELECT part.*, n_rows, rmse, mae, r2, mean_abs_gap
FROM (FROM {{error_metrics}} JOIN (SELECT part, avg(gap) AS mean_abs_gap FROM errors GROUP BY part) USING (part))
