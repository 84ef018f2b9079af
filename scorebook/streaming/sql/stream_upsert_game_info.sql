WITH versions AS (
    SELECT game_id, delivery_id, modified_at,
        arg_min(col3, record_no) FILTER (col2 = 'hometeam') AS hometeam,
        arg_min(col3, record_no) FILTER (col2 = 'visteam') AS visteam,
        arg_min(col3, record_no) FILTER (col2 = 'date') AS day,
        arg_min(col3, record_no) FILTER (col2 = 'attendance') AS crowd,
        arg_min(col3, record_no) FILTER (col2 = 'temp') AS degrees,
        arg_min(col3, record_no) FILTER (col2 = 'timeofgame') AS minutes
    FROM delivered_records
    WHERE event_type = 'info'
    GROUP BY ALL
)
SELECT game_id, delivery_id, modified_at AT TIME ZONE 'UTC' AS modified_at, hometeam, visteam,
    TRY_CAST(regexp_extract(day, '^\s*(\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)\s*$', 1)
        AS DATE) AS date,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(crowd, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS INTEGER)
        AS attendance,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(degrees, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT) AS temp,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(minutes, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT)
        AS timeofgame
FROM versions
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY versions.modified_at DESC, delivery_id DESC) = 1
