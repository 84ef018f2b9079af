SELECT count(*) AS total FROM labelled_lines WHERE event_type = 'id'
