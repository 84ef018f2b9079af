WITH table_rows AS (
    SELECT 'game_events' AS table_name, game_id FROM stage_log_lines WHERE event_type = 'play'
    UNION ALL SELECT DISTINCT 'game_info', game_id FROM stage_log_lines WHERE event_type = 'info'
    UNION ALL SELECT 'game_data', game_id FROM stage_log_lines WHERE event_type = 'data'
    UNION ALL SELECT 'game_rosters', game_id FROM stage_log_lines WHERE event_type IN ('start', 'sub')
    UNION ALL SELECT 'umpire_change_events', game_id FROM stage_log_lines WHERE contains(col2, 'umpchange')
    UNION ALL SELECT 'comments', game_id FROM stage_log_lines
        WHERE event_type = 'com' AND NOT contains(col2, 'umpchange')
    UNION ALL SELECT 'adjustments', game_id FROM stage_log_lines
        WHERE event_type IN ('badj', 'padj', 'ladj', 'radj', 'presadj')
)
SELECT table_name, count(game_id) AS row_count, count(DISTINCT game_id) AS game_count, built_in_run
FROM (VALUES
    ('game_events', 1), ('game_info', 1), ('game_data', 1),
    ('game_rosters', 2), ('umpire_change_events', 2), ('comments', 2), ('adjustments', 2)
) runs (table_name, built_in_run) LEFT JOIN table_rows USING (table_name)
GROUP BY ALL
