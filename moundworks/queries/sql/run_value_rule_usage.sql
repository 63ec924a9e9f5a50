SELECT play_text, rule_number, pitch_rv, count(*) AS pitches,
       count(*) FILTER (list_contains(matches[rule_number + 1:11], true)) AS overridden
FROM {{derived_pitches}}
WHERE len(failed_rules) = 0
GROUP BY ALL
