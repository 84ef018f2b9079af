SELECT record_id, game_id,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(col2, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT) AS inning,
    CASE WHEN col3 SIMILAR TO '(?i)\s*(1|t|true|y|yes)\s*' THEN true
         WHEN col3 SIMILAR TO '(?i)\s*(0|f|false|n|no)\s*' THEN false END AS is_home_team,
    col4 AS player_id, col5 AS count, col6 AS pitches, col7 AS play_description
FROM staged_records
WHERE event_type = 'play'
