WITH RECURSIVE source AS (
    SELECT player_id FROM game_rosters
    WHERE player_id != 'unknown' AND is_home_team IS NOT NULL
    GROUP BY player_id
    ORDER BY count(DISTINCT game_id) DESC, player_id
    LIMIT 1
), reached (player_id, distance) USING KEY (player_id) AS (
    SELECT player_id, 0 FROM source
    UNION ALL
    SELECT DISTINCT teammate, distance + 1
    FROM reached JOIN teammate_pairs USING (player_id)
    WHERE teammate NOT IN (SELECT player_id FROM recurring.reached)
)
SELECT player_id, (SELECT player_id FROM source) AS source_id, distance
FROM (SELECT DISTINCT player_id FROM teammate_pairs) LEFT JOIN reached USING (player_id)
