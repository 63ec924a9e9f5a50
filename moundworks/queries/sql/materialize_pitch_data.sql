WITH pitch_history AS {{silver_from_feeds}}
SELECT * FROM {{season_type_summary}}
