-- Each person's latest revision.
SELECT * FROM players QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC) = 1
