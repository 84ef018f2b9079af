WITH merged AS (
    SELECT game_id, delivery_id, record_no AS place, event_type, col2, col3 FROM winning_records
    UNION ALL
    SELECT game_id, NULL, record_id, event_type, col2, col3
    FROM staged_records ANTI JOIN winning_records USING (game_id)
), games AS (
    SELECT game_id, delivery_id, count(*) AS record_count, count(*) FILTER (event_type = 'play') AS play_count,
        arg_min(col3, place) FILTER (event_type = 'info' AND col2 = 'attendance') AS crowd
    FROM merged
    GROUP BY ALL
)
SELECT game_id,
    CASE WHEN delivery_id IS NULL THEN 'kept'
         WHEN game_id IN (SELECT game_id FROM staged_records) THEN 'replaced'
         ELSE 'inserted' END AS action,
    delivery_id, record_count, play_count,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(crowd, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS INTEGER)
        AS attendance
FROM games
