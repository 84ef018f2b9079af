WITH facts AS (
    SELECT game_id, coalesce(col2, 'null') AS name, arg_min(col3, record_id) AS cell
    FROM staged_records
    WHERE event_type = 'info'
    GROUP BY ALL
), names AS (
    SELECT name FROM facts
    UNION SELECT unnest(['number', 'temp', 'timeofgame', 'windspeed', 'attendance', 'date', 'inputtime'])
)
SELECT name AS column_name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position,
    count(cell) AS filled_games, count(DISTINCT cell) AS distinct_values
FROM (SELECT max(name) AS name FROM names WHERE lower(name) != 'game_id' GROUP BY lower(name))
LEFT JOIN facts USING (name)
GROUP BY name
