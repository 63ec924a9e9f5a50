-- Every raw file, with its document if the body is one whole JSON object.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS game
FROM game_feeds
