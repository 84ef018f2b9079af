SELECT record_id, game_id, col2 AS info_key, col3 AS info_value FROM staged_records WHERE event_type = 'info'
