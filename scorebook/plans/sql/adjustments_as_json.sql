SELECT record_id, game_id, event_type,
    CAST(json_object('event_name', label, key2, col2, key3, col3) AS VARCHAR) AS adjustment_json
FROM adjustment_records
