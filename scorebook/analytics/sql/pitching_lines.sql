WITH outs_per_play AS (
    SELECT record_id, count(*) AS outs_made FROM runner_moves WHERE is_out GROUP BY record_id
), credits AS (
    SELECT * FROM pitched_plays LEFT JOIN outs_per_play USING (record_id)
    UNION ALL BY NAME
    SELECT game_id, season, player_code AS pitcher_id, metric_value
    FROM game_data LEFT JOIN game_calendar USING (game_id)
    WHERE metric_type = 'er'
)
SELECT pitcher_id, season, count(DISTINCT game_id) AS games,
    count(*) FILTER (is_plate_appearance) AS batters_faced,
    CAST(coalesce(sum(outs_made), 0) AS BIGINT) AS outs,
    count(*) FILTER (hit_bases > 0) AS hits,
    count(*) FILTER (outcome = 'walk') AS walks,
    count(*) FILTER (outcome = 'strikeout') AS strikeouts,
    CAST(coalesce(sum(metric_value) FILTER (metric_value >= 0), 0) AS BIGINT) AS earned_runs,
    27 * earned_runs / nullif(outs, 0) AS era
FROM credits
WHERE pitcher_id IS NOT NULL
GROUP BY pitcher_id, season
