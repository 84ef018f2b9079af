-- The non-blank lines of the delivered logs. Bytes are spelt in hex, cut into valid runs and invalid
-- sequences, and decoded one by one, so that each invalid sequence can become U+FFFD.
WITH runs AS (
    SELECT delivery_id, source_file, regexp_extract_all(hex(content),
        '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).(?:[89AB].)?'
        || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}|..') AS runs
    FROM log_files
    WHERE source_file SIMILAR TO '(events|ngl_b|ngl_e|allstar)/[^/]+'
), texts AS (
    SELECT *, array_to_string([coalesce(TRY(decode(unhex(run))), chr(65533)) FOR run IN runs], '') AS text FROM runs
), split AS (
    SELECT *, regexp_extract_all(regexp_replace(text, '^\x{FEFF}', ''), '[^\r\n]*[^\x00-\x20][^\r\n]*') AS lines
    FROM texts
)
SELECT delivery_id, source_file, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM split
