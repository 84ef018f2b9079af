-- The plays with their outcomes, seasons and dates.
SELECT p.*, season, game_date,
    CASE WHEN d LIKE 'NP%' THEN 'no_play'
         WHEN d[:2] IN ('SB', 'CS', 'PO', 'WP', 'PB', 'BK', 'DI') THEN 'running'
         WHEN d LIKE 'HR%' THEN 'home_run'
         WHEN d LIKE 'HP%' THEN 'hit_by_pitch'
         WHEN d LIKE 'W%' OR d LIKE 'IW%' THEN 'walk'
         WHEN d LIKE 'K%' THEN 'strikeout'
         WHEN d LIKE 'S%' THEN 'single'
         WHEN d LIKE 'D%' THEN 'double'
         WHEN d LIKE 'T%' THEN 'triple'
         WHEN d LIKE 'E%' THEN 'error'
         WHEN d LIKE 'FC%' THEN 'fielders_choice'
         WHEN regexp_matches(d, '^[0-9]') THEN 'field_out'
         ELSE 'unknown' END AS outcome,
    outcome NOT IN ('no_play', 'running', 'unknown') AS is_plate_appearance,
    is_plate_appearance AND outcome NOT IN ('walk', 'hit_by_pitch') AND NOT regexp_matches(d, '/S[FH]') AS is_at_bat,
    CASE outcome WHEN 'single' THEN 1 WHEN 'double' THEN 2 WHEN 'triple' THEN 3 WHEN 'home_run' THEN 4 ELSE 0 END
        AS hit_bases,
    CAST(len(regexp_extract_all(d, '-H')) + if(outcome = 'home_run' AND d NOT LIKE '%B-H%', 1, 0) AS INTEGER) AS runs
FROM (SELECT *, coalesce(play_description, '') AS d FROM game_events) p LEFT JOIN game_calendar USING (game_id)
