SELECT record_id, game_id, event_type,
    unnest(['event_name', key2, key3]) AS map_key, unnest([label, col2, col3]) AS map_value
FROM adjustment_records
