WITH steps AS (
    SELECT s.*, season, is_plate_appearance, batter_id, pitcher_id,
        lead(outs_before) OVER half AS next_outs, lead(bases_before) OVER half AS next_bases
    FROM base_out_states s JOIN pitched_plays USING (record_id)
    WINDOW half AS (PARTITION BY s.game_id, s.inning, s.is_home_team ORDER BY s.record_id)
), valued AS (
    SELECT p.season, batter_id, pitcher_id,
        runs_on_play + CASE WHEN next_outs < 3 THEN later.expected_runs ELSE 0 END - own.expected_runs AS gain
    FROM steps p
    LEFT JOIN run_expectancy own ON own.season IS NOT DISTINCT FROM p.season
        AND own.outs_before = p.outs_before AND own.bases_before = p.bases_before
    LEFT JOIN run_expectancy later ON later.season IS NOT DISTINCT FROM p.season
        AND later.outs_before = next_outs AND later.bases_before = next_bases
    WHERE is_plate_appearance
), roles AS (
    SELECT 'batter' AS role, batter_id AS player_id, season, gain FROM valued
    UNION ALL
    SELECT 'pitcher', pitcher_id, season, -gain FROM valued
)
SELECT role, player_id, season, count(*) AS plate_appearances, count(gain) AS valued_plays, round(sum(gain), 9) AS run_value
FROM roles
WHERE player_id IS NOT NULL
GROUP BY ALL
