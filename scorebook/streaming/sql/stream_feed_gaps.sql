SELECT feed_id, lag(seq, 1, -1) OVER (PARTITION BY feed_id ORDER BY seq) + 1 AS first_missing,
    seq - 1 AS last_missing, seq - first_missing AS missing_lines
FROM (SELECT DISTINCT feed_id, seq FROM feed_lines WHERE seq >= 0)
QUALIFY missing_lines > 0
