-- A step-by-step replay: the state before each play follows from the state before the previous one.
WITH RECURSIVE plays AS (
    SELECT * FROM decoded_plays WHERE inning IS NOT NULL AND is_home_team IS NOT NULL
), effects AS (
    SELECT record_id, CAST(count(*) FILTER (is_out) AS INTEGER) AS outs,
        bit_or(CASE runner WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 4 END) AS vacated,
        bit_or(CASE to_base WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 4 END) AS reached
    FROM runner_moves
    GROUP BY record_id
), placements AS (
    SELECT p.record_id, bit_or(CASE col3 WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 4 END) AS placed
    FROM adjustment_records a ASOF JOIN plays p ON a.game_id = p.game_id AND a.record_id < p.record_id
    WHERE event_type = 'radj'
    GROUP BY p.record_id
), steps AS MATERIALIZED (
    SELECT record_id, game_id, inning, is_home_team, runs, coalesce(outs, 0) AS outs,
        coalesce(vacated, 0) AS vacated, coalesce(reached, 0) AS reached, coalesce(placed, 0) AS placed,
        row_number() OVER (PARTITION BY game_id, inning, is_home_team ORDER BY record_id) AS step,
        sum(runs) OVER (PARTITION BY game_id, inning, is_home_team ORDER BY record_id DESC) AS runs_to_end
    FROM plays LEFT JOIN effects USING (record_id) LEFT JOIN placements USING (record_id)
), replay AS (
    SELECT *, 0 AS outs_before, placed AS bases_before FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, r.outs_before + r.outs, ((r.bases_before & (7 - r.vacated)) | r.reached) | s.placed
    FROM replay r JOIN steps s USING (game_id, inning, is_home_team)
    WHERE s.step = r.step + 1
)
SELECT record_id, game_id, inning, is_home_team, outs_before, bases_before,
    outs AS outs_on_play, runs AS runs_on_play, CAST(runs_to_end AS INTEGER) AS runs_to_end
FROM replay
