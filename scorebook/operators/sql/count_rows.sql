SELECT count(*) AS total FROM staged_records
