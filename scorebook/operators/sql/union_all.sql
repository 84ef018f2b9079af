SELECT game_id, player_id FROM game_events
UNION ALL SELECT game_id, player_id FROM game_rosters
UNION ALL SELECT game_id, player_code FROM game_data
