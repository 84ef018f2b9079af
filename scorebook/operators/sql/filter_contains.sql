SELECT * FROM staged_records WHERE col2 LIKE '%umpchange%'
