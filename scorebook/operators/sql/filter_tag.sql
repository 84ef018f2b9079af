SELECT * FROM staged_records WHERE event_type = 'play'
