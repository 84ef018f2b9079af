SELECT * EXCLUDE (header_line_no) FROM labelled_lines WHERE game_id IS NOT NULL
