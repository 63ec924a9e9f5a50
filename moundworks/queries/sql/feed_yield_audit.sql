SELECT file_path, game IS NOT NULL AS is_valid, coalesce(plays, 0) AS plays, coalesce(events, 0) AS events,
       coalesce(pitches, 0) AS pitches, coalesce(silver_rows, 0) AS silver_rows
FROM {{game_documents}}
LEFT JOIN (
    SELECT file_path, count(*) AS plays, sum(n_events)::BIGINT AS events FROM {{explode_plays}} GROUP BY ALL
) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS pitches FROM {{pitch_texts}} GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS silver_rows FROM {{silver_from_feeds}} GROUP BY ALL) USING (file_path)
