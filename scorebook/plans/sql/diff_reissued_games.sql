SELECT game_id, event_type, col2, col3, col4, col5, col6, col7,
    count(*) FILTER (side = 'old') AS old_count, count(*) FILTER (side = 'new') AS new_count
FROM (
    SELECT *, 'old' AS side FROM staged_records SEMI JOIN winning_records USING (game_id)
    UNION ALL BY NAME
    SELECT *, 'new' AS side FROM winning_records SEMI JOIN staged_records USING (game_id)
)
GROUP BY ALL
HAVING old_count != new_count
