WITH first_load AS (
    SELECT source_file, first(content ORDER BY modified_at DESC, delivery_id DESC) AS loaded
    FROM log_files
    WHERE modified_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY source_file
)
SELECT source_file,
    CASE WHEN loaded IS NULL THEN 'added' WHEN loaded != content THEN 'changed' ELSE 'unchanged' END AS change,
    delivery_id, count(game_id) AS play_rows, count(DISTINCT game_id) AS game_count
FROM current_deliveries
LEFT JOIN first_load USING (source_file)
LEFT JOIN (SELECT * FROM stage_log_files WHERE event_type = 'play') USING (source_file)
GROUP BY ALL
