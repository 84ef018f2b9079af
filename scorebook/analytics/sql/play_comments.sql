WITH placed AS (
    SELECT record_id, row_number() OVER (PARTITION BY game_id ORDER BY record_id) AS place FROM staged_records
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY game_id ORDER BY record_id) AS run
    FROM comments JOIN placed USING (record_id)
), notes AS (
    SELECT min(record_id) AS first_record_id, game_id, count(*) AS pieces,
        string_agg(comment, ' ' ORDER BY record_id) AS note
    FROM runs
    GROUP BY game_id, run
)
SELECT n.*, p.record_id AS play_record_id, player_id, play_description
FROM notes n ASOF LEFT JOIN game_events p ON n.game_id = p.game_id AND n.first_record_id > p.record_id
