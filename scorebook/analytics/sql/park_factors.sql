WITH home AS (
    SELECT season, home_team AS team, site, count(*) AS home_games,
        CAST(sum(home_score + away_score) AS BIGINT) AS home_game_runs
    FROM league_games
    GROUP BY ALL
), road AS (
    SELECT season, away_team AS team, count(*) AS games, CAST(sum(home_score + away_score) AS BIGINT) AS runs
    FROM league_games
    GROUP BY ALL
)
SELECT home.*, coalesce(games, 0) AS road_games, coalesce(runs, 0) AS road_game_runs,
    (home_game_runs / home_games) / (nullif(runs, 0) / games) AS park_factor
FROM home LEFT JOIN road USING (season, team)
