WITH RECURSIVE reached AS (
    SELECT player_id, teammate AS origin FROM teammate_pairs WHERE player_id = teammate
    UNION
    SELECT teammate, origin FROM reached JOIN teammate_pairs USING (player_id) WHERE origin < teammate
)
SELECT player_id, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY player_id
