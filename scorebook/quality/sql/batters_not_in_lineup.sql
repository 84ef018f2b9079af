WITH places AS (
    SELECT p.record_id, arg_max_null(r.player_id, r.record_id) = p.player_id AS holds,
        bool_or(r.player_id = p.player_id) AS held
    FROM game_events p
    JOIN game_rosters r ON r.game_id = p.game_id AND r.is_home_team = p.is_home_team AND r.record_id < p.record_id
    WHERE r.batting_order BETWEEN 1 AND 9
    GROUP BY p.record_id, p.player_id, r.batting_order
)
SELECT record_id, game_id, player_id, if(bool_or(held), 'replaced', 'never_entered') AS reason
FROM game_events LEFT JOIN places USING (record_id)
WHERE player_id IS NOT NULL AND is_home_team IS NOT NULL
GROUP BY ALL
HAVING bool_or(holds) IS NOT TRUE
