WITH split AS (
    SELECT *, NOT regexp_matches(line, '[^\x00-\x20]') AS is_blank, [
        nullif(if(raw LIKE '"%', replace(regexp_extract(raw, '^"((?:\\.|[^"])*)', 1), '\"', '"'), raw), '')
        FOR raw IN regexp_extract_all(line || ',', '("(?:\\.|[^"\\])*"?|[^,]*),', 1)
    ] AS f
    FROM log_lines
)
SELECT source_file, source_file SIMILAR TO '(events|ngl_b|ngl_e|allstar)/[^/]+' AS is_loaded,
    count(*) AS line_count,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (f[1] = 'id') AS id_records,
    count(*) FILTER (NOT is_blank AND coalesce(f[1], '') NOT IN (
        'id', 'info', 'start', 'sub', 'play', 'data', 'com', 'badj', 'padj', 'ladj', 'radj', 'presadj'
    )) AS other_tags,
    count(*) FILTER (list_count(f[8:]) > 0) AS wide_records,
    CAST(max(length(line)) AS INTEGER) AS longest_line
FROM split
GROUP BY source_file
