SELECT game_id,
    count(*) FILTER (event_type = 'play') AS event_rows,
    least(count(*) FILTER (event_type = 'info'), 1) AS info_rows,
    count(*) FILTER (event_type = 'data') AS data_rows,
    count(*) FILTER (event_type IN ('start', 'sub')) AS roster_rows,
    count(*) FILTER (contains(col2, 'umpchange')) AS umpire_change_rows,
    count(*) FILTER (event_type = 'com' AND NOT contains(col2, 'umpchange')) AS comment_rows,
    count(*) FILTER (event_type IN ('badj', 'padj', 'ladj', 'radj', 'presadj')) AS adjustment_rows
FROM staged_records
GROUP BY game_id
HAVING event_rows + info_rows + data_rows + roster_rows + umpire_change_rows + comment_rows + adjustment_rows > 0
