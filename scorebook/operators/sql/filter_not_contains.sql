SELECT * FROM staged_records WHERE event_type = 'com' AND col2 NOT LIKE '%umpchange%'
