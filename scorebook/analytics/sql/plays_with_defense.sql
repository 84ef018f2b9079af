WITH fielders AS (
    SELECT p.record_id, p.game_id, p.player_id AS batter_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 1) AS pitcher_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 2) AS catcher_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 3) AS first_base_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 4) AS second_base_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 5) AS third_base_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 6) AS shortstop_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 7) AS left_field_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 8) AS center_field_id,
        arg_max_null(r.player_id, r.record_id) FILTER (fielding_position = 9) AS right_field_id
    FROM game_events p
    LEFT JOIN game_rosters r
        ON r.game_id = p.game_id AND r.is_home_team = NOT p.is_home_team AND r.record_id < p.record_id
    GROUP BY ALL
)
SELECT f.*, coalesce(u.umpire_id, i.umphome) AS plate_umpire_id
FROM fielders f
ASOF LEFT JOIN (SELECT * FROM umpire_change_events WHERE position = 'umphome' AND umpire_id != '') u
    ON f.game_id = u.game_id AND f.record_id > u.record_id
LEFT JOIN game_info i ON i.game_id = f.game_id
