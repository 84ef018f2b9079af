-- The scored games that have a season and two different clubs.
SELECT * FROM game_scores JOIN game_calendar USING (game_id) WHERE season IS NOT NULL AND home_team != away_team
