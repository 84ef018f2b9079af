SELECT r.*, h.col2 AS game_id
FROM feed_records r
ASOF LEFT JOIN (SELECT * FROM feed_records WHERE event_type = 'id') h ON r.feed_id = h.feed_id AND r.seq >= h.seq
