WITH counted AS (
    SELECT window_day, model_version, slice_name, column_name, previous_day, category,
           sum(if(is_now, n, 0)) AS now, sum(if(is_now, 0, n)) AS before
    FROM {{compared_days}}
    JOIN (SELECT * RENAME (window_day AS counted_on) FROM {{monitored_texts}})
        USING (counted_on, model_version, slice_name)
    WHERE column_name IN ('pitch_type', 'p_throws', 'stand')
    GROUP BY ALL
), shares AS (
    SELECT *, now / sum(now) OVER mix AS a, before / sum(before) OVER mix AS b,
           greatest(a, 0.0001) AS raised_a, greatest(b, 0.0001) AS raised_b
    FROM counted
    WINDOW mix AS (PARTITION BY window_day, model_version, slice_name, column_name)
)
SELECT window_day, model_version, slice_name, column_name, previous_day, count(*) AS n_categories,
       sum(abs(a - b)) / 2 AS total_variation, sum((raised_a - raised_b) * ln(raised_a / raised_b)) AS psi
FROM shares
GROUP BY ALL
