-- Every two players who were on one side in a game, in both orders, and every player with themselves.
WITH members AS (SELECT * FROM game_rosters WHERE player_id != 'unknown')
SELECT DISTINCT a.player_id, b.player_id AS teammate FROM members a JOIN members b USING (game_id, is_home_team)
