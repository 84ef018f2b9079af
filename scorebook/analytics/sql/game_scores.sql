SELECT game_id,
    CAST(coalesce(sum(runs) FILTER (NOT is_home_team), 0) AS BIGINT) AS away_score,
    CAST(coalesce(sum(runs) FILTER (is_home_team), 0) AS BIGINT) AS home_score,
    count(*) FILTER (hit_bases > 0 AND NOT is_home_team) AS away_hits,
    count(*) FILTER (hit_bases > 0 AND is_home_team) AS home_hits,
    max(inning) AS innings,
    CASE sign(home_score - away_score) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'tie' END AS winner
FROM decoded_plays
WHERE is_home_team IS NOT NULL
GROUP BY game_id
