SELECT record_id, map_key, map_value FROM adjustments
