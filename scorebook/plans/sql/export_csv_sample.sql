SELECT nullif(COLUMNS(['event_type', 'col2', 'col3', 'col4', 'col5', 'col6', 'col7']), ''),
    nullif(game_id, '') AS game_id, record_id
FROM staged_records
ORDER BY record_id
LIMIT 1000
