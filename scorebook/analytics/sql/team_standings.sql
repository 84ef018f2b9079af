WITH sides AS (
    SELECT season, winner, 'home' AS side, home_team AS team, home_score AS own, away_score AS other FROM league_games
    UNION ALL
    SELECT season, winner, 'away', away_team, away_score, home_score FROM league_games
)
SELECT season, team, count(*) AS games,
    count(*) FILTER (winner = side) AS wins,
    count(*) FILTER (winner NOT IN (side, 'tie')) AS losses,
    count(*) FILTER (winner = 'tie') AS ties,
    count(*) FILTER (winner = side AND side = 'home') AS home_wins,
    CAST(sum(own) AS BIGINT) AS runs_for, CAST(sum(other) AS BIGINT) AS runs_against,
    wins / nullif(wins + losses, 0) AS win_rate
FROM sides
GROUP BY season, team
