-- The silver rows of the raw files, without their run stamp.
WITH pitch_events AS (SELECT *, NULL AS file_batch_time FROM {{flatten_pitch_events}})
SELECT * EXCLUDE file_batch_time FROM {{silver_from_events}}
