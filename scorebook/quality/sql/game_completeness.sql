SELECT *,
    CASE WHEN id_records > 1 THEN 'repeated'
         WHEN plays = 0 THEN 'no_plays'
         WHEN info_records = 0 THEN 'no_info'
         WHEN away_starters < 9 OR home_starters < 9 THEN 'short_lineup'
         WHEN last_inning IS NULL OR last_inning < 9 THEN 'short_game'
         ELSE 'complete' END AS status
FROM (
    SELECT s.game_id,
        count(*) FILTER (s.event_type = 'id') AS id_records,
        count(*) FILTER (s.event_type = 'info') AS info_records,
        count(*) FILTER (s.event_type = 'play') AS plays,
        count(DISTINCT batting_order) FILTER (NOT r.is_home_team) AS away_starters,
        count(DISTINCT batting_order) FILTER (r.is_home_team) AS home_starters,
        max(inning) AS last_inning
    FROM staged_records s
    LEFT JOIN game_events USING (record_id)
    LEFT JOIN (SELECT * FROM game_rosters WHERE event_type = 'start' AND batting_order BETWEEN 1 AND 9) r
        USING (record_id)
    GROUP BY s.game_id
)
