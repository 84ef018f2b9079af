-- The records of every delivery that belong to a game.
SELECT r.*, h.col2 AS game_id, f.modified_at
FROM read_log_files r
ASOF JOIN (SELECT * FROM read_log_files WHERE event_type = 'id') h
    ON r.delivery_id = h.delivery_id AND r.record_no >= h.record_no
JOIN log_files f ON f.delivery_id = r.delivery_id
WHERE h.col2 IS NOT NULL
