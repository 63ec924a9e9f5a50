WITH gains AS (
    SELECT alias, game_pk,
           (max(prediction) FILTER (alias = 'champion') OVER (PARTITION BY row_id) - pitch_rv) ^ 2
               - (prediction - pitch_rv) ^ 2 AS gain
    FROM {{season_predictions}}
    WHERE len(gaps) = 0
), per_game AS (
    SELECT alias, mse_gain, count(*) AS n, sum(gain - mse_gain) AS deviation
    FROM (SELECT *, avg(gain) OVER (PARTITION BY alias) AS mse_gain FROM gains WHERE alias <> 'champion')
    GROUP BY alias, mse_gain, game_pk
)
SELECT alias AS model_alias, count(*) AS games, sum(n)::BIGINT AS n_rows, mse_gain,
       sqrt(sum(deviation ^ 2) * games / nullif(games - 1, 0)) / n_rows AS standard_error,
       CASE WHEN mse_gain > 1.96 * standard_error THEN 'better'
            WHEN mse_gain < -1.96 * standard_error THEN 'worse' ELSE 'undecided' END AS verdict
FROM per_game
GROUP BY alias, mse_gain
