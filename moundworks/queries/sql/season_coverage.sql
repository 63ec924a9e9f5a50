SELECT season, count(*) AS pitches, count(DISTINCT pitcher_id) AS pitchers FROM pitch_history GROUP BY ALL
