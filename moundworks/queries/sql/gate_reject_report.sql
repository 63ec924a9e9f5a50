SELECT season, rule_name, count(*) AS pitches, count(*) FILTER (len(failed_rules) = 0) AS passed,
       count(*) FILTER (list_contains(failed_rules, rule_name)) AS failed,
       count(*) FILTER (failed_rules = [rule_name]) AS failed_alone
FROM (
    SELECT season, failed_rules,
           unnest(['pitch_type', 'release_speed', 'spin_rate', 'pfx_x', 'pfx_z', 'extension', 'p_throws', 'stand'])
               AS rule_name
    FROM {{derived_pitches}}
)
GROUP BY ALL
