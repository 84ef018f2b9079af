-- Every pair of games whose sets of plays have a Jaccard similarity of 0.7 or more, found exhaustively.
WITH plays AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS size
    FROM (SELECT DISTINCT game_id, to_json([col2, col3, col4, col5, col6, col7]) AS play FROM filter_tag)
)
SELECT a.game_id AS game_id_a, b.game_id AS game_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM plays a JOIN plays b ON a.play = b.play AND a.game_id < b.game_id
GROUP BY a.game_id, b.game_id, a.size, b.size
HAVING similarity >= 0.7
