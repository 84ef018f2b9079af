WITH entries (game_id, record_id, table_name, detail) AS (
    SELECT game_id, record_id, 'game_events', play_description FROM game_events
    UNION ALL SELECT game_id, record_id, 'game_rosters', player_id FROM game_rosters
    UNION ALL SELECT game_id, record_id, 'umpire_change_events', umpire_id FROM umpire_change_events
    UNION ALL SELECT game_id, record_id, 'comments', comment FROM comments
    UNION ALL SELECT game_id, record_id, 'adjustments', label FROM adjustment_records
)
SELECT e.game_id, row_number() OVER (PARTITION BY e.game_id ORDER BY e.record_id, table_name) AS step,
    e.record_id, table_name, inning, detail
FROM entries e
ASOF LEFT JOIN (SELECT * FROM game_events WHERE inning IS NOT NULL) p
    ON e.game_id = p.game_id AND e.record_id >= p.record_id
