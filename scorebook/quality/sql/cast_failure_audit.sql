WITH lost (table_name, column_name, raw_value, record_id) AS (
    SELECT 'game_events', 'inning', col2, record_id
    FROM game_events JOIN staged_records USING (record_id) WHERE inning IS NULL
    UNION ALL SELECT 'game_events', 'is_home_team', col3, record_id
    FROM game_events JOIN staged_records USING (record_id) WHERE is_home_team IS NULL
    UNION ALL SELECT 'game_rosters', 'is_home_team', col4, record_id
    FROM game_rosters JOIN staged_records USING (record_id) WHERE is_home_team IS NULL
    UNION ALL SELECT 'game_rosters', 'batting_order', col5, record_id
    FROM game_rosters JOIN staged_records USING (record_id) WHERE batting_order IS NULL
    UNION ALL SELECT 'game_rosters', 'fielding_position', col6, record_id
    FROM game_rosters JOIN staged_records USING (record_id) WHERE fielding_position IS NULL
    UNION ALL SELECT 'umpire_change_events', 'inning', string_split(col2, ',')[2], record_id
    FROM umpire_change_events JOIN staged_records USING (record_id) WHERE inning IS NULL
    UNION ALL SELECT 'game_data', 'metric_value', col4, record_id
    FROM staged_records
    WHERE event_type = 'data'
        AND TRY_CAST(trunc(TRY_CAST(regexp_extract(col4, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT)
            IS NULL
    UNION ALL SELECT 'game_info', key, value, record_id
    FROM first_facts
    WHERE key IN ('number', 'temp', 'timeofgame', 'windspeed', 'attendance', 'date', 'inputtime')
        AND as_short IS NULL AND as_int IS NULL AND as_date IS NULL AND as_timestamp IS NULL
)
SELECT table_name, column_name, raw_value, count(*) AS failures, min(record_id) AS first_record_id
FROM lost
WHERE raw_value IS NOT NULL
GROUP BY ALL
