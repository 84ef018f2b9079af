WITH days AS (
    SELECT pitcher_id, game_date, count(DISTINCT record_id) AS batters_faced, count(pitch_no) AS pitches
    FROM pitched_plays LEFT JOIN pitch_events USING (record_id)
    WHERE is_plate_appearance AND game_date IS NOT NULL AND pitcher_id != 'unknown'
    GROUP BY ALL
)
SELECT d.*,
    CAST(min(d.game_date - e.game_date - 1) FILTER (e.game_date < d.game_date) AS INTEGER) AS rest_days,
    CAST(sum(e.batters_faced) FILTER (d.game_date - e.game_date < 7) AS BIGINT) AS batters_7_days,
    CAST(sum(e.pitches) FILTER (d.game_date - e.game_date < 7) AS BIGINT) AS pitches_7_days
FROM days d JOIN days e ON e.pitcher_id = d.pitcher_id AND e.game_date <= d.game_date
GROUP BY ALL
