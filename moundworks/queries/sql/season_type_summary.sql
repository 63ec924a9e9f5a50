SELECT season, pitch_type, count(*) AS pitches, round(avg(pitch_rv::DOUBLE), 4) AS avg_pitch_rv
FROM pitch_history
GROUP BY ALL
