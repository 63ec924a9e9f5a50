-- Every pitch event with what is derived from it, the run-value rules it matches and the gate rules it fails.
SELECT *,
       if(p_throws = 'L', -1, 1) * pfx_x AS pfx_x_hnorm,
       if(p_throws = 'L', -1, 1) * release_x AS release_x_hnorm,
       lower(coalesce(call_description, pitch_description, '')) AS call_text,
       lower(coalesce(play_event_type, play_event, '')) AS play_text,
       contains(call_text, 'swinging strike')::INT AS is_whiff,
       vy0 * vy0 - 2 * ay * 48.583333 AS vy_squared,
       CASE WHEN vy_squared > 0 AND ay <> 0 THEN -sqrt(vy_squared) END AS vy,
       -degrees(atan((vz0 + az * ((vy - vy0) / ay)) / vy)) AS vaa,
       list_transform(['home.run', 'triple', 'double', 'single'], lambda word: regexp_matches(play_text, word, 's'))
           || list_transform(['hit by pitch', 'ball', 'foul', 'called strike', 'swinging strike'],
                             lambda word: contains(call_text, word))
           || [is_in_play IS TRUE, is_strike IS TRUE, true] AS matches,
       list_position(matches, true) AS rule_number,
       [0.140, 0.100, 0.075, 0.050, 0.045, 0.025, -0.005, -0.025, -0.040, 0.015, -0.018, 0.000]
           [rule_number]::DECIMAL(3, 3) AS pitch_rv,
       list_distinct([
           if(pitch_type IS NULL, 'pitch_type', NULL), if(release_speed IS NULL, 'release_speed', NULL),
           if(spin_rate IS NULL, 'spin_rate', NULL), if(pfx_x IS NULL, 'pfx_x', NULL),
           if(pfx_z IS NULL, 'pfx_z', NULL), if(extension IS NULL, 'extension', NULL),
           if(p_throws IN ('R', 'L'), NULL, 'p_throws'), if(stand IN ('R', 'L'), NULL, 'stand')
       ]) AS failed_rules
FROM pitch_events
WHERE is_pitch
