SELECT 'staged_records' AS origin, game_id, event_type, col2, col3, col4, col5, col6, col7 FROM staged_records
UNION ALL
SELECT 'log_lines', game_id, event_type, col2, col3, col4, col5, col6, col7 FROM stage_log_lines
UNION ALL
SELECT 'log_files', game_id, event_type, col2, col3, col4, col5, col6, col7 FROM stage_log_files
