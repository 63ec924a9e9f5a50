-- Each logged prediction in the overall slice and in that of its pitch type.
SELECT *, unnest(['all', pitch_type]) AS slice_name FROM {{logged_predictions}}
