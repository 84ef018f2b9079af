WITH entries AS (
    SELECT *, count(player_name) OVER (PARTITION BY player_id, player_name) AS name_uses,
        count(fielding_position) OVER (PARTITION BY player_id, fielding_position) AS position_uses
    FROM game_rosters
    WHERE player_id IS NOT NULL
)
SELECT player_id, count(DISTINCT game_id) AS games,
    count(DISTINCT game_id) FILTER (event_type = 'start') AS games_started,
    first(player_name ORDER BY name_uses DESC, player_name) AS usual_name,
    count(DISTINCT player_name) AS name_variants,
    first(fielding_position ORDER BY position_uses DESC, fielding_position) AS usual_position,
    updated_at IS NOT NULL AS in_register, last_name AS register_last_name
FROM entries LEFT JOIN current_register USING (player_id)
GROUP BY ALL
