SELECT * FROM staged_records ORDER BY record_id LIMIT 20
