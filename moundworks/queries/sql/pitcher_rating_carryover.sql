WITH to_score AS (
    SELECT * FROM {{fastballs}} WHERE len(gaps) = 0 AND season IN (2024, 2025)
), seasons AS (
    SELECT pitcher_id, season, count(*) AS n, avg(prediction) AS rating, avg(pitch_rv) AS result
    FROM {{tree_predictions}}
    WHERE alias = 'champion'
    GROUP BY ALL
)
SELECT min_fastballs, count(*) AS pitchers,
       if(pitchers > 1, corr(earlier.rating, later.rating), NULL) AS rating_to_rating,
       if(pitchers > 1, corr(earlier.rating, later.result), NULL) AS rating_to_result,
       if(pitchers > 1, corr(earlier.result, later.result), NULL) AS result_to_result
FROM seasons AS earlier
JOIN seasons AS later ON earlier.pitcher_id = later.pitcher_id AND earlier.season < later.season
JOIN (VALUES (25), (100), (250)) AS minimums (min_fastballs) ON least(earlier.n, later.n) >= min_fastballs
GROUP BY min_fastballs
