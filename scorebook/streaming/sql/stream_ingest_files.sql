WITH routed AS (
    SELECT delivery_id, game_id, unnest([
        CASE WHEN event_type = 'play' THEN 'game_events'
             WHEN event_type = 'data' THEN 'game_data'
             WHEN event_type IN ('start', 'sub') THEN 'game_rosters'
             WHEN event_type = 'com' AND NOT contains(col2, 'umpchange') THEN 'comments'
             WHEN event_type IN ('badj', 'padj', 'ladj', 'radj', 'presadj') THEN 'adjustments' END,
        CASE WHEN contains(col2, 'umpchange') THEN 'umpire_change_events' END
    ]) AS table_name
    FROM delivered_records
)
SELECT delivery_id, table_name, count(*) AS row_count, count(DISTINCT game_id) AS game_count
FROM routed
WHERE table_name IS NOT NULL
GROUP BY ALL
