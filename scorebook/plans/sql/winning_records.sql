-- Each delivered game's records in the newest delivery that holds it.
SELECT * FROM delivered_records
QUALIFY rank() OVER (PARTITION BY game_id ORDER BY modified_at DESC, delivery_id DESC) = 1
