SELECT game_id,
    max(as_int) FILTER (key = 'attendance') AS attendance,
    max(as_date) FILTER (key = 'date') AS date,
    max(value) FILTER (key = 'daynight') AS daynight,
    max(value) FILTER (key = 'hometeam') AS hometeam,
    max(as_timestamp) FILTER (key = 'inputtime') AS inputtime,
    max(as_short) FILTER (key = 'number') AS number,
    max(value) FILTER (key = 'site') AS site,
    max(as_short) FILTER (key = 'temp') AS temp,
    max(as_short) FILTER (key = 'timeofgame') AS timeofgame,
    max(value) FILTER (key = 'umphome') AS umphome,
    max(value) FILTER (key = 'usedh') AS usedh,
    max(value) FILTER (key = 'visteam') AS visteam,
    max(as_short) FILTER (key = 'windspeed') AS windspeed
FROM (SELECT DISTINCT game_id FROM staged_records WHERE event_type = 'info') LEFT JOIN first_facts USING (game_id)
GROUP BY game_id
