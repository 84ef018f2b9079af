SELECT event_type, count(*) AS records FROM staged_records GROUP BY event_type
