SELECT player_id, season, count(DISTINCT game_id) AS games, count(*) AS plate_appearances,
    count(*) FILTER (is_at_bat) AS at_bats,
    count(*) FILTER (hit_bases > 0) AS hits,
    count(*) FILTER (outcome = 'home_run') AS home_runs,
    count(*) FILTER (outcome = 'walk') AS walks,
    count(*) FILTER (outcome = 'strikeout') AS strikeouts,
    CAST(sum(hit_bases) AS BIGINT) AS total_bases,
    hits / nullif(at_bats, 0) AS batting_average,
    total_bases / nullif(at_bats, 0) AS slugging,
    count(*) FILTER (hit_bases > 0 OR outcome IN ('walk', 'hit_by_pitch'))
        / nullif(count(*) FILTER (is_at_bat OR outcome IN ('walk', 'hit_by_pitch') OR d LIKE '%/SF%'), 0)
        AS on_base_rate
FROM decoded_plays
WHERE is_plate_appearance AND player_id IS NOT NULL
GROUP BY player_id, season
