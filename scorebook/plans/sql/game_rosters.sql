SELECT game_id, record_id, event_type, col2 AS player_id, col3 AS player_name,
    CASE WHEN col4 SIMILAR TO '(?i)\s*(1|t|true|y|yes)\s*' THEN true
         WHEN col4 SIMILAR TO '(?i)\s*(0|f|false|n|no)\s*' THEN false END AS is_home_team,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(col5, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT)
        AS batting_order,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(col6, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT)
        AS fielding_position
FROM staged_records
WHERE event_type IN ('start', 'sub')
