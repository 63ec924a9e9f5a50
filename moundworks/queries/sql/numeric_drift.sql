WITH running AS (
    SELECT *, count(measured) FILTER (is_now) OVER up_to / count(measured) FILTER (is_now) OVER whole
              - count(measured) FILTER (NOT is_now) OVER up_to / count(measured) FILTER (NOT is_now) OVER whole AS gap
    FROM {{compared_numbers}}
    WINDOW whole AS (PARTITION BY comparison), up_to AS (PARTITION BY comparison ORDER BY measured)
)
SELECT comparison.*, 'CONSECUTIVE' AS drift_type, n_values, n_previous, delta_mean,
       if(delta_mean IS NULL, NULL, widest_gap) AS ks
FROM (
    SELECT comparison, count(measured) FILTER (is_now) AS n_values, count(measured) FILTER (NOT is_now) AS n_previous,
           avg(measured) FILTER (is_now) - avg(measured) FILTER (NOT is_now) AS delta_mean, max(abs(gap)) AS widest_gap
    FROM running
    GROUP BY comparison
)
