"""Game scores and derived team and ballpark statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.plays import decoded_plays
from scorebook.operators.joins import lookup
from scorebook.operators.rows import append_null_row
from scorebook.plans.seasons import game_calendar
from scorebook.storage import checkpoint


def game_scores(log: DataFrame) -> DataFrame:
    """Compute each game's score and winner from its plays. Incomplete games use the score at the last play."""
    plays = decoded_plays(log).filter("is_home_team IS NOT NULL")
    scores = plays.groupBy("game_id").agg(
        F.expr("sum(if(is_home_team, 0, runs)) AS away_score"),
        F.expr("sum(if(is_home_team, runs, 0)) AS home_score"),
        F.expr("count_if(hit_bases > 0 AND NOT is_home_team) AS away_hits"),
        F.expr("count_if(hit_bases > 0 AND is_home_team) AS home_hits"),
        F.max("inning").alias("innings"),
    )
    winner_sql = "CASE WHEN home_score > away_score THEN 'home' WHEN away_score > home_score THEN 'away' ELSE 'tie' END"
    return scores.withColumn("winner", F.expr(winner_sql))


def team_games(log: DataFrame) -> DataFrame:
    """Unpivot each scored, dated game between two different teams into one row per team."""
    schedule = game_calendar(log).filter(
        "season IS NOT NULL AND home_team != away_team"
    )
    unpivot_sql = """stack(2,
        true, home_team, away_team, home_score, away_score,
        false, away_team, home_team, away_score, home_score
    ) AS (at_home, team, opponent, runs_for, runs_against)"""
    return (
        game_scores(log)
        .join(schedule, "game_id")
        .selectExpr("season", "game_date", "site", unpivot_sql)
    )


def team_standings(log: DataFrame) -> DataFrame:
    """Return each team's win-loss record and run totals per season."""
    standings = (
        team_games(log)
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(runs_for > runs_against) AS wins"),
            F.expr("count_if(runs_for < runs_against) AS losses"),
            F.expr("count_if(runs_for = runs_against) AS ties"),
            F.expr("count_if(at_home AND runs_for > runs_against) AS home_wins"),
            F.sum("runs_for").alias("runs_for"),
            F.sum("runs_against").alias("runs_against"),
        )
    )
    return standings.selectExpr("*", "try_divide(wins, wins + losses) AS win_rate")


def park_factors(log: DataFrame) -> DataFrame:
    """Compute the ratio of runs per game at each team's ballparks to runs per game on the road, by season."""
    venue_totals = checkpoint(
        team_games(log)
        .groupBy("season", "team", "at_home", F.expr("if(at_home, site, NULL) AS site"))
        .agg(
            F.count("*").alias("games"), F.expr("sum(runs_for + runs_against) AS runs")
        )
    )
    home = venue_totals.filter("at_home").selectExpr(
        "season", "team", "site", "games AS home_games", "runs AS home_game_runs"
    )
    road = venue_totals.filter("NOT at_home").selectExpr(
        "season", "team", "games AS road_games", "runs AS road_game_runs"
    )
    factor_sql = "try_divide(home_game_runs / home_games, try_divide(road_game_runs, road_games)) AS park_factor"
    return (
        lookup(home, road, ["season", "team"])
        .fillna(0, ["road_games", "road_game_runs"])
        .selectExpr("*", factor_sql)
    )


def attendance_rollup(log: DataFrame) -> DataFrame:
    """Roll up attendance and game duration by season and home team, by season, and overall. 0 and -1 mean missing."""
    games = game_calendar(log, ["attendance", "timeofgame"]).selectExpr(
        "game_id",
        "season",
        "home_team",
        "if(attendance > 0, attendance, NULL) AS crowd",
        "if(timeofgame > 0, timeofgame, NULL) AS minutes",
    )
    report = (
        append_null_row(games)
        .rollup("season", "home_team")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'team' WHEN 1 THEN 'season' ELSE 'all' END AS level"
            ),
            F.count("game_id").alias("games"),
            F.count("crowd").alias("counted_games"),
            F.sum("crowd").alias("total_attendance"),
            F.avg("crowd").alias("mean_attendance"),
            F.max("crowd").alias("max_attendance"),
            F.avg("minutes").alias("mean_minutes"),
        )
    )
    return report.filter("games > 0 OR level = 'all'").selectExpr(
        "level", "* EXCEPT (level)"
    )
