-- The value that counts for each game and info key: the first that is not null.
SELECT game_id, col2 AS key, col3 AS value, record_id, as_short, as_int, as_date, as_timestamp
FROM staged_records LEFT JOIN cast_columns USING (record_id)
WHERE event_type = 'info' AND col3 IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY game_id, col2)
