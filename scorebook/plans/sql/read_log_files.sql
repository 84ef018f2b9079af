SELECT delivery_id, record_no, source_file,
    f[1] AS event_type, f[2] AS col2, f[3] AS col3, f[4] AS col4, f[5] AS col5, f[6] AS col6, f[7] AS col7
FROM (
    SELECT *, [
        nullif(if(raw LIKE '"%', replace(regexp_extract(raw, '^"((?:\\.|[^"])*)', 1), '\"', '"'), raw), '')
        FOR raw IN regexp_extract_all(line || ',', '("(?:\\.|[^"\\])*"?|[^,]*),', 1)
    ] AS f
    FROM delivered_lines
    WHERE regexp_matches(line, '[^\x00-\x20]')
)
