WITH numbered AS (
    SELECT delivery_id, record_no, row_number() OVER (ORDER BY source_file, record_no) - 1 AS record_id
    FROM delivered_lines SEMI JOIN current_deliveries USING (delivery_id)
)
SELECT source_file, record_no, event_type, col2, col3, col4, col5, col6, col7, game_id, record_id
FROM delivered_records JOIN numbered USING (delivery_id, record_no)
