SELECT ['team', 'season', NULL, 'all'][grouping(season, home_team) + 1] AS level, season, home_team, count(*) AS games,
    count(*) FILTER (attendance > 0) AS counted_games,
    CAST(sum(attendance) FILTER (attendance > 0) AS BIGINT) AS total_attendance,
    avg(attendance) FILTER (attendance > 0) AS mean_attendance,
    max(attendance) FILTER (attendance > 0) AS max_attendance,
    avg(timeofgame) FILTER (timeofgame > 0) AS mean_minutes
FROM game_info JOIN game_calendar USING (game_id)
GROUP BY ROLLUP (season, home_team)
