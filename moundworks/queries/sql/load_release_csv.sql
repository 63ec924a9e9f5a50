WITH pitch_history AS {{release_csv_conform}}
SELECT * FROM {{season_coverage}}
