WITH logged AS (
    SELECT game_id,
        trim(max(value) FILTER (key = 'date'), ' ') AS day, trim(max(value) FILTER (key = 'inputtime'), ' ') AS moment
    FROM first_facts
    GROUP BY game_id
)
SELECT game_id,
    if(day SIMILAR TO '\d{4}(-\d\d-|/\d\d/)\d\d', TRY_CAST(day AS DATE), NULL) AS game_date,
    CAST(year(game_date) AS INTEGER) AS season,
    CASE WHEN moment SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' THEN try_strptime(moment, '%Y-%m-%d %H:%M:%S')
         WHEN moment SIMILAR TO '\d{4}/\d\d/\d\d \d\d?:\d\d[AP]M' THEN try_strptime(moment, '%Y/%m/%d %I:%M%p')
    END AS input_time,
    hometeam AS home_team, visteam AS away_team, site
FROM game_info LEFT JOIN logged USING (game_id)
