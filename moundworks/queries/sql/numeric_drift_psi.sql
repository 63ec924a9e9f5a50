WITH days AS (
    SELECT comparison, list(measured) FILTER (is_now AND measured IS NOT NULL) AS now,
           list_sort(list(measured) FILTER (NOT is_now AND measured IS NOT NULL)) AS before
    FROM {{compared_numbers}}
    GROUP BY comparison
), bins AS (
    SELECT *, unnest(list_prepend('-inf'::DOUBLE, cuts)) AS low, unnest(list_append(cuts, 'inf'::DOUBLE)) AS high
    FROM (
        SELECT *, list_sort(list_distinct([before[(k * len(before) + 9) // 10] FOR k IN range(1, 10)])) AS cuts
        FROM days
        WHERE len(now) > 0 AND len(before) > 0
    )
), shares AS (
    SELECT comparison,
           greatest(len(list_filter(now, lambda x: x > low AND x <= high)) / len(now), 0.0001) AS a,
           greatest(len(list_filter(before, lambda x: x > low AND x <= high)) / len(before), 0.0001) AS b
    FROM bins
)
SELECT comparison.*, n_bins, psi
FROM (
    SELECT comparison, nullif(count(a), 0)::INT AS n_bins, sum((a - b) * ln(a / b)) AS psi
    FROM days LEFT JOIN shares USING (comparison)
    GROUP BY comparison
)
