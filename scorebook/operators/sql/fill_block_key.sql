SELECT source_file, line_no, line, game_id FROM labelled_lines JOIN log_lines USING (source_file, line_no)
