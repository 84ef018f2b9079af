SELECT source_file, line_no, line, if(header_line_no IS NULL, 'no_header', 'empty_id') AS reason
FROM labelled_lines JOIN log_lines USING (source_file, line_no)
WHERE game_id IS NULL
