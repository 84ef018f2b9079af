SELECT game_id, col2 AS metric_type, col3 AS player_code,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(col4, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT)
        AS metric_value
FROM staged_records
WHERE event_type = 'data'
