-- The fastballs of 2025, each with the prediction of every aliased version.
WITH to_score AS (SELECT * FROM {{fastballs}} WHERE season = 2025)
SELECT * FROM {{tree_predictions}}
