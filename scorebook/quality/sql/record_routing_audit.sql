WITH routed AS (
    SELECT event_type, game_id,
        coalesce(event_type IN (
            'play', 'info', 'data', 'start', 'sub', 'badj', 'padj', 'ladj', 'radj', 'presadj'
        ), false) OR record_id IN (SELECT record_id FROM comments) AS taken,
        record_id IN (SELECT record_id FROM umpire_change_events) AS is_change
    FROM staged_records
)
SELECT event_type, count(*) AS records, count(DISTINCT game_id) AS games,
    count(*) FILTER (taken) AS by_tag, count(*) FILTER (is_change) AS umpire_changes,
    count(*) FILTER (taken AND is_change) AS doubled, count(*) FILTER (NOT (taken OR is_change)) AS dropped
FROM routed
GROUP BY event_type
