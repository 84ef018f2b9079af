SELECT * FROM staged_records WHERE event_type IN ('start', 'sub')
