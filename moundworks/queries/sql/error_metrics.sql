-- The regression metrics of each `part` of the enclosing query's `errors (part, actual, error)`.
SELECT part, count(*) AS n_rows, count(error) AS n_labelled, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae,
       CASE WHEN count(error) < 2 THEN NULL
            WHEN count(DISTINCT actual) FILTER (error IS NOT NULL) = 1 THEN bool_and(error = 0)::DOUBLE
            ELSE 1 - avg(error * error) / var_pop(actual) FILTER (error IS NOT NULL) END AS r2
FROM errors
GROUP BY part
