WITH letters AS (
    SELECT record_id, game_id, CAST(generate_subscripts(codes, 1) AS INTEGER) AS pitch_no, unnest(codes) AS code
    FROM (SELECT *, regexp_extract_all(pitches, '[A-Z]') AS codes FROM decoded_plays WHERE is_plate_appearance)
)
SELECT record_id, pitch_no, game_id, code,
    CASE WHEN code IN ('B', 'I') THEN 'ball'
         WHEN code = 'C' THEN 'called_strike'
         WHEN code = 'S' THEN 'swinging_strike'
         WHEN code IN ('F', 'T', 'L') THEN 'foul'
         WHEN code = 'H' THEN 'hit_batter'
         WHEN code = 'X' THEN 'in_play'
         ELSE 'other' END AS result,
    CAST(least(count(*) FILTER (code IN ('B', 'I')) OVER earlier, 3) AS INTEGER) AS balls_before,
    CAST(least(count(*) FILTER (code IN ('C', 'S', 'F', 'T', 'L')) OVER earlier, 2) AS INTEGER) AS strikes_before
FROM letters
WINDOW earlier AS (PARTITION BY record_id ORDER BY pitch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
