SELECT record_id, nullif(game_id, '') AS game_id, nullif(comment, '') AS comment FROM comments
