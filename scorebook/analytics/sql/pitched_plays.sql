-- The decoded plays with their batters, pitchers and plate umpires.
SELECT p.*, batter_id, pitcher_id, plate_umpire_id FROM decoded_plays p JOIN plays_with_defense USING (record_id)
