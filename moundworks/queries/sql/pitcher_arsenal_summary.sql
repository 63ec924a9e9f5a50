SELECT season, pitcher_id, pitch_type, count(*) AS pitches, sum(is_whiff)::BIGINT AS whiffs,
       avg(release_speed) AS avg_release_speed, avg(pfx_x_hnorm) AS avg_pfx_x_hnorm, avg(vaa) AS avg_vaa,
       avg(pitch_rv) AS avg_pitch_rv
FROM {{silver_from_events}}
GROUP BY ALL
