-- Each adjustment with its label and the keys of its two fields.
SELECT record_id, game_id, event_type, label, key2, col2, key3, col3
FROM staged_records JOIN (VALUES
    ('badj', 'Batter Adjustment', 'player_id', 'hand'),
    ('padj', 'Pitcher Adjustment', 'player_id', 'hand'),
    ('ladj', 'Lineup Adjustment', 'batting_team', 'batting_order_position'),
    ('radj', 'Runner Adjustment', 'player_id', 'base'),
    ('presadj', 'Pitcher Responsiblity Adjustment', 'player_id', 'base')
) kinds (event_type, label, key2, key3) USING (event_type)
