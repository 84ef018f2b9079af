WITH timed AS (
    SELECT DISTINCT feed_id, seq, coalesce(sent_at, received_at) AS sent,
        greatest(epoch_us(received_at) - epoch_us(sent), 0) // 1000 AS delay_ms
    FROM feed_lines
)
SELECT feed_id, date_trunc('hour', make_timestamp(epoch_us(sent))) AS hour_start, count(*) AS line_count,
    count(*) FILTER (delay_ms > 600000) AS late_lines, max(delay_ms) AS max_delay_ms
FROM timed
GROUP BY ALL
