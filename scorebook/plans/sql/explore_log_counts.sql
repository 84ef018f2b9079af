SELECT 'records' AS measure, count(*) AS total FROM labelled_lines
UNION ALL SELECT 'games', count(*) FROM labelled_lines WHERE event_type = 'id'
UNION ALL SELECT 'orphans', count(*) FROM check_orphans
UNION ALL SELECT table_name, row_count FROM resume_refresh
