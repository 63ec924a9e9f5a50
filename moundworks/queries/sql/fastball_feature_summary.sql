SELECT season, pitch_type, count(*) AS pitches, round(avg(pitch_rv), 5) AS avg_pitch_rv,
       round(avg(if(isnan(release_speed), NULL, release_speed)), 2) AS avg_release_speed,
       round(avg(if(isnan(spin_rate), NULL, spin_rate))) AS avg_spin_rate
FROM {{fastballs}}
GROUP BY ALL
