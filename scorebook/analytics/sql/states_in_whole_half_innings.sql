-- The states before the third out, in half-innings that have exactly three.
SELECT s.*, season, is_plate_appearance
FROM base_out_states s JOIN decoded_plays USING (record_id)
QUALIFY outs_before < 3 AND sum(outs_on_play) OVER (PARTITION BY s.game_id, s.inning, s.is_home_team) = 3
