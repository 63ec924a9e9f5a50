WITH numbered AS (
    SELECT *, strftime(make_timestamp(epoch_us(scored_at)), '%Y-%m') AS month,
           dense_rank() OVER (ORDER BY month, try_cast(model_version AS HUGEINT), model_version) AS written_by
    FROM prediction_log
), months AS (
    SELECT month, min(written_by) AS opened_by, lead(min(written_by)) OVER (ORDER BY month) AS replaced_by
    FROM numbered GROUP BY month
), changes AS (
    SELECT written_by AS write_number, if(written_by = opened_by, 'overwrite', 'append') AS write_mode,
           'insert' AS change_type, numbered.*
    FROM numbered JOIN months USING (month)
    UNION ALL
    SELECT replaced_by, 'overwrite', 'delete', numbered.*
    FROM numbered JOIN months USING (month) WHERE replaced_by IS NOT NULL
)
SELECT write_number, write_mode, change_type, game_pk, at_bat_index, pitch_number, model_version, scored_at,
       predicted_run_value, actual_run_value
FROM changes
