SELECT game_id, col2 AS info_key, count(*) AS records, count(DISTINCT col3) AS distinct_values,
    arg_min(col3, record_id) AS kept_value, arg_max(col3, record_id) AS last_value
FROM staged_records
WHERE event_type = 'info' AND col3 IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
