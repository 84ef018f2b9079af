-- The records of the extracted logs, each with the latest id record of its file.
SELECT r.*, h.col2 AS game_id, h.line_no AS header_line_no,
    row_number() OVER (ORDER BY r.source_file, r.line_no) - 1 AS record_id
FROM (SELECT * FROM read_records WHERE source_file SIMILAR TO '(events|ngl_b|ngl_e|allstar)/[^/]+') r
ASOF LEFT JOIN (SELECT * FROM read_records WHERE event_type = 'id') h
    ON r.source_file = h.source_file AND r.line_no >= h.line_no
