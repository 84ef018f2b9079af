WITH typed AS (
    SELECT feed_id, game_id, seq, col4 AS player_id,
        TRY_CAST(trunc(TRY_CAST(regexp_extract(col2, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT)
        AS inning,
        CASE WHEN col3 SIMILAR TO '(?i)\s*(1|t|true|y|yes)\s*' THEN true
         WHEN col3 SIMILAR TO '(?i)\s*(0|f|false|n|no)\s*' THEN false END AS at_home,
        len(regexp_extract_all(col7, '-H')) + if(col7 LIKE 'HR%' AND col7 NOT LIKE '%B-H%', 1, 0) AS runs
    FROM stream_label_feed
    WHERE event_type = 'play' AND game_id IS NOT NULL
)
SELECT feed_id, game_id, count(*) AS plays,
    CAST(coalesce(sum(runs) FILTER (NOT at_home), 0) AS BIGINT) AS away_score,
    CAST(coalesce(sum(runs) FILTER (at_home), 0) AS BIGINT) AS home_score,
    max(seq) AS last_seq, arg_max_null(inning, seq) AS inning, arg_max_null(at_home, seq) AS is_home_team,
    arg_max_null(player_id, seq) AS batter_id
FROM typed
GROUP BY feed_id, game_id
