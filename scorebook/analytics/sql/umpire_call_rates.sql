WITH called AS (
    SELECT plate_umpire_id AS umpire_id, p.game_id, code,
        avg(CAST(code = 'C' AS INTEGER)) OVER (PARTITION BY balls_before, strikes_before) AS share
    FROM pitch_events p JOIN plays_with_defense USING (record_id)
    WHERE code IN ('B', 'C') AND plate_umpire_id IS NOT NULL
)
SELECT umpire_id, count(DISTINCT game_id) AS games, count(*) AS calls, count(*) FILTER (code = 'C') AS called_strikes,
    sum(share) AS expected_strikes, called_strikes / calls AS strike_rate
FROM called
GROUP BY umpire_id
