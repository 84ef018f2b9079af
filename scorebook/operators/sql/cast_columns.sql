SELECT record_id, col2 AS info_key, col3 AS raw_value,
    CASE WHEN col2 IN ('number', 'temp', 'timeofgame', 'windspeed') THEN
        TRY_CAST(trunc(TRY_CAST(regexp_extract(col3, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT)
    END AS as_short,
    CASE WHEN col2 = 'attendance' THEN
        TRY_CAST(trunc(TRY_CAST(regexp_extract(col3, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS INTEGER)
    END AS as_int,
    CASE WHEN col2 = 'usedh' THEN
        CASE WHEN col3 SIMILAR TO '(?i)\s*(1|t|true|y|yes)\s*' THEN true
         WHEN col3 SIMILAR TO '(?i)\s*(0|f|false|n|no)\s*' THEN false END
    END AS as_boolean,
    CASE WHEN col2 = 'date' THEN
        TRY_CAST(regexp_extract(col3, '^\s*(\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)\s*$', 1)
        AS DATE)
    END AS as_date,
    CASE WHEN col2 = 'inputtime' THEN
        TRY_CAST(regexp_extract(col3, '^\s*(\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)\s*$', 1)
        AS TIMESTAMP)
    END AS as_timestamp
FROM staged_records
WHERE event_type = 'info'
    AND col2 IN ('number', 'temp', 'timeofgame', 'windspeed', 'attendance', 'usedh', 'date', 'inputtime')
