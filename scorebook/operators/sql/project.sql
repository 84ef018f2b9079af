SELECT game_id, record_id, event_type, coalesce(event_type = 'id', false) AS opens_game FROM staged_records
