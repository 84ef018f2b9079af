SELECT * FROM game_rosters
