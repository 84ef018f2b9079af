SELECT record_id, game_id, season, game_date, site,
    CASE WHEN is_home_team THEN home_team WHEN NOT is_home_team THEN away_team END AS batting_team,
    CASE WHEN is_home_team THEN away_team WHEN NOT is_home_team THEN home_team END AS fielding_team,
    inning, player_id, play_description
FROM game_events LEFT JOIN game_calendar USING (game_id)
