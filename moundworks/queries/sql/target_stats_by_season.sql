SELECT season, count(*) AS n_rows, avg(pitch_rv) AS mean_rv, stddev_samp(pitch_rv) AS std_rv
FROM {{fastballs}}
WHERE season IS NOT NULL AND list_has_all(['p_throws', 'stand'], gaps)
GROUP BY ALL
