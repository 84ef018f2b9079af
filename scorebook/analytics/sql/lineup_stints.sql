WITH stints AS (
    SELECT record_id, game_id, is_home_team, batting_order, player_id, fielding_position,
        lead(record_id) OVER place AS end_record_id, lead(player_id) OVER place AS next_player_id
    FROM game_rosters
    WHERE is_home_team IS NOT NULL AND batting_order IS NOT NULL
    WINDOW place AS (PARTITION BY game_id, is_home_team, batting_order ORDER BY record_id)
)
SELECT s.*, count(p.record_id) FILTER (s.end_record_id IS NULL OR p.record_id < s.end_record_id) AS plays
FROM stints s LEFT JOIN game_events p ON p.game_id = s.game_id AND p.record_id > s.record_id
GROUP BY ALL
