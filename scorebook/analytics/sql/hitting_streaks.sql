WITH played AS (
    SELECT player_id, game_id, game_date, bool_or(hit_bases > 0) AS has_hit,
        row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS nth
    FROM decoded_plays
    WHERE player_id != 'unknown' AND game_date IS NOT NULL
    GROUP BY player_id, game_id, game_date
    HAVING bool_or(is_at_bat)
), runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY player_id ORDER BY nth) AS run FROM played WHERE has_hit
)
SELECT player_id, count(*) AS games, arg_min(game_id, nth) AS first_game_id, arg_max(game_id, nth) AS last_game_id,
    min(game_date) AS first_date, max(game_date) AS last_date
FROM runs
GROUP BY player_id, run
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY games DESC, run) = 1
