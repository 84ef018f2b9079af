SELECT batter_id, pitcher_id, count(DISTINCT game_id) AS games, count(*) AS plate_appearances,
    count(*) FILTER (is_at_bat) AS at_bats,
    count(*) FILTER (hit_bases > 0) AS hits,
    count(*) FILTER (outcome = 'home_run') AS home_runs,
    count(*) FILTER (outcome = 'walk') AS walks,
    count(*) FILTER (outcome = 'strikeout') AS strikeouts,
    max(game_date) AS last_met
FROM pitched_plays
WHERE is_plate_appearance AND batter_id IS NOT NULL AND pitcher_id IS NOT NULL
GROUP BY ALL
