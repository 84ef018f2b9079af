SELECT * RENAME (adjustment_json AS adjustment_events_map) FROM adjustments_as_json
