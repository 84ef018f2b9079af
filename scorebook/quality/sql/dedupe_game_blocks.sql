WITH blocks AS (
    SELECT game_id, source_file, header_line_no AS first_line_no,
        list([event_type, col2, col3, col4, col5, col6, col7] ORDER BY line_no) AS records
    FROM labelled_lines
    WHERE game_id IS NOT NULL
    GROUP BY ALL
)
SELECT game_id, CAST(row_number() OVER copies AS INTEGER) AS copy_no, source_file, first_line_no,
    len(records) AS record_count, to_json(records) = first_value(to_json(records)) OVER copies AS same_as_first
FROM blocks
WINDOW copies AS (PARTITION BY game_id ORDER BY source_file, first_line_no)
QUALIFY count(*) OVER (PARTITION BY game_id) > 1
