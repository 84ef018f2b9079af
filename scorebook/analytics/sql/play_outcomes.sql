SELECT record_id, game_id, player_id, outcome, is_plate_appearance, is_at_bat, hit_bases, runs FROM decoded_plays
