WITH candidates AS (
    SELECT *, unnest(['B', '1', '2', '3']) AS runner, string_split(regexp_extract(d, '(?s)\.(.*)', 1), ';') AS pieces
    FROM decoded_plays
), stated AS (
    SELECT *, [piece FOR piece IN pieces IF piece[1] = runner AND regexp_matches(piece, '^.[-X][123H]')][1] AS advance
    FROM candidates
), moves AS (
    SELECT record_id, runner, game_id,
        CASE WHEN advance IS NOT NULL THEN if(advance[2] = 'X', 'out', advance[3])
             WHEN d[:3] || runner IN ('SB21', 'SB32') THEN d[3]
             WHEN d[:3] || runner IN ('CS21', 'CS32', 'PO11', 'PO22', 'PO33') THEN 'out'
             WHEN runner != 'B' THEN if(outcome = 'field_out' AND contains(d, '(' || runner || ')'), 'out', NULL)
             WHEN outcome = 'double' THEN '2'
             WHEN outcome = 'triple' THEN '3'
             WHEN outcome = 'home_run' THEN 'H'
             WHEN outcome = 'strikeout' OR outcome = 'field_out' AND d NOT LIKE '%/FO%' THEN 'out'
             WHEN is_plate_appearance THEN '1' END AS result
    FROM stated
)
SELECT record_id, runner, game_id, nullif(result, 'out') AS to_base, result = 'out' AS is_out
FROM moves
WHERE result IS NOT NULL
