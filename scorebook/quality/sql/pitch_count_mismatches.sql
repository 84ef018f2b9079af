SELECT record_id, p.game_id, pitches, p.count AS recorded_count,
    arg_max(concat(balls_before, strikes_before), pitch_no) AS derived_count
FROM game_events p JOIN pitch_events USING (record_id)
WHERE p.count SIMILAR TO '[0-9]{2}'
GROUP BY ALL
HAVING recorded_count != derived_count
