WITH turns AS (
    SELECT * FROM pitched_plays WHERE is_plate_appearance
), logged AS (
    SELECT t.record_id,
        arg_max(col3, a.record_id) FILTER (event_type = 'badj' AND col2 = batter_id) AS badj,
        arg_max(col3, a.record_id) FILTER (event_type = 'padj' AND col2 = pitcher_id) AS padj
    FROM adjustment_records a ASOF JOIN turns t ON a.game_id = t.game_id AND a.record_id < t.record_id
    WHERE col3 IN ('L', 'R')
    GROUP BY t.record_id
), pitched AS (
    SELECT record_id, game_id, batter_id, pitcher_id, badj, padj,
        coalesce(padj, if(throws IN ('L', 'R'), throws, NULL)) AS pitch_hand
    FROM turns LEFT JOIN logged USING (record_id) LEFT JOIN current_register r ON r.player_id = pitcher_id
)
SELECT record_id, game_id, batter_id, pitcher_id,
    CASE WHEN badj IS NOT NULL THEN badj
         WHEN bats IN ('L', 'R') THEN bats
         WHEN bats = 'B' AND pitch_hand = 'L' THEN 'R'
         WHEN bats = 'B' AND pitch_hand = 'R' THEN 'L' END AS bat_hand,
    pitch_hand, badj IS NOT NULL OR padj IS NOT NULL AS adjusted
FROM pitched LEFT JOIN current_register r ON r.player_id = batter_id
