SELECT record_id, game_id, col2 AS comment
FROM staged_records
WHERE event_type = 'com' AND NOT contains(col2, 'umpchange')
