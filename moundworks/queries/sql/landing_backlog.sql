SELECT season, game_pk, format('season={}/game_data_{}.json', season, game_pk) AS file_path,
       count(*) AS listings
FROM {{schedule_game_list}}
WHERE season IN (2024, 2025) AND file_path NOT IN (SELECT file_path FROM game_feeds)
GROUP BY ALL
