SELECT sequence, count(*) AS occurrences, CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM (SELECT string_agg(code, '' ORDER BY pitch_no) AS sequence FROM pitch_events GROUP BY record_id)
GROUP BY sequence
QUALIFY occurrences * 1000 >= total
