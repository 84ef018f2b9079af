"""Batting totals, leaderboards, matchups and hitting streaks.

Plays are aggregated per game before any join, and later per-player aggregations use map-side partial
aggregation. This avoids data skew from the placeholder player ID, which accounts for a tenth of all plays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.lineups import pitched_plays
from scorebook.analytics.plays import plate_appearances
from scorebook.layout import UNKNOWN_PLAYER
from scorebook.operators.joins import lookup
from scorebook.operators.numbering import with_offsets
from scorebook.operators.ordered import OrderedGroups, repartition_by_keys, sum_before
from scorebook.plans.seasons import game_calendar, with_calendar
from scorebook.storage import checkpoint

LEADER_CATEGORIES = ("hits", "home_runs", "walks", "strikeouts", "total_bases")

# SQL expressions for a decoded play's contribution to each counting statistic.
PLAY_STAT_EXPRS = {
    "plate_appearances": "int(is_plate_appearance)",
    "at_bats": "int(is_at_bat)",
    "hits": "int(hit_bases > 0)",
    "doubles": "int(hit_bases = 2)",
    "triples": "int(hit_bases = 3)",
    "home_runs": "int(hit_bases = 4)",
    "walks": "int(outcome = 'walk')",
    "strikeouts": "int(outcome = 'strikeout')",
    "total_bases": "hit_bases",
    "free_passes": "int(outcome IN ('walk', 'hit_by_pitch'))",
    "sacrifice_flies": "int(outcome NOT IN ('walk', 'hit_by_pitch') AND contains(play_description, '/SF'))",
}

_BASIC_STATS = (
    "plate_appearances",
    "at_bats",
    "hits",
    "home_runs",
    "walks",
    "strikeouts",
)


def play_stat_aggregates(*stat_names: str) -> list[Column]:
    """Return aggregate expressions that sum the given statistics over decoded plays."""
    return [F.expr(f"sum({PLAY_STAT_EXPRS[name]}) AS {name}") for name in stat_names]


def game_stat_aggregates(*stat_names: str) -> list[Column]:
    """Return aggregate expressions over per-game rows: a ``games`` count and the sum of each given column."""
    return [
        F.count("*").alias("games"),
        *(F.expr(f"sum({name}) AS {name}") for name in stat_names),
    ]


def batting_lines(log: DataFrame) -> DataFrame:
    """Compute totals and rates per batter and season. Undated games are grouped under a null season."""
    stat_names = (*_BASIC_STATS, "total_bases", "free_passes", "sacrifice_flies")
    appearances_df = plate_appearances(log).filter("player_id IS NOT NULL")
    game_stats_df = appearances_df.groupBy("game_id", "player_id").agg(
        *play_stat_aggregates(*stat_names)
    )
    season_stats_df = (
        with_calendar(game_stats_df, log, "season")
        .groupBy("player_id", "season")
        .agg(*game_stat_aggregates(*stat_names))
    )
    return season_stats_df.selectExpr(
        "* EXCEPT (free_passes, sacrifice_flies)",
        "try_divide(hits, at_bats) AS batting_average",
        "try_divide(total_bases, at_bats) AS slugging",
        "try_divide(hits + free_passes, at_bats + free_passes + sacrifice_flies) AS on_base_rate",
    )


def season_leaders(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` batters per season in each of five categories, including ties.

    Spark pushes the rank limit down to each map task, so only each task's top rows are
    shuffled rather than all of a season's batters.
    """
    batting_df = batting_lines(log).filter(
        F.col("season").isNotNull() & (F.col("player_id") != UNKNOWN_PLAYER)
    )
    totals_df = batting_df.unpivot(
        ["season", "player_id"], list(LEADER_CATEGORIES), "category", "total"
    ).filter("total > 0")
    rank = F.rank().over(
        Window.partitionBy("season", "category").orderBy(F.desc("total"))
    )
    ranked_df = totals_df.select(
        "season", "category", "player_id", "total", rank.alias("place")
    )
    return ranked_df.filter(F.col("place") <= top_n)


def batter_pitcher_matchups(log: DataFrame) -> DataFrame:
    """Aggregate batting statistics for each batter-pitcher pair.

    The number of pairs grows with the log, so the partition count scales too. Each pair contributes one row per game.
    """
    matchup_keys = ["batter_id", "pitcher_id"]

    def aggregate_by_game(plays_df: DataFrame) -> DataFrame:
        appearances_df = plays_df.filter(
            "is_plate_appearance AND batter_id IS NOT NULL AND pitcher_id IS NOT NULL"
        )
        return with_calendar(
            appearances_df.groupBy("game_id", *matchup_keys).agg(
                *play_stat_aggregates(*_BASIC_STATS)
            ),
            log,
            "game_date",
        )

    matchups_df = repartition_by_keys(
        pitched_plays(log, aggregate_by_game), matchup_keys, log.count()
    )
    return matchups_df.groupBy(*matchup_keys).agg(
        *game_stat_aggregates(*_BASIC_STATS), F.max("game_date").alias("last_met")
    )


def hitting_streaks(log: DataFrame) -> DataFrame:
    """Find each batter's longest hitting streak, choosing the earliest on ties.

    Games without a date, or in which the player had no at-bat, neither extend nor break a streak.
    """
    dated_games_df = checkpoint(
        game_calendar(log)
        .filter("game_date IS NOT NULL")
        .select("game_date", "game_id")
    )
    schedule_df = with_offsets(dated_games_df, ["game_date", "game_id"], "game_no")
    appearances_df = plate_appearances(log).filter(F.col("player_id") != UNKNOWN_PLAYER)
    game_stats_df = (
        appearances_df.groupBy("game_id", "player_id")
        .agg(*play_stat_aggregates("at_bats", "hits"))
        .filter("at_bats > 0")
    )
    player_games_df = checkpoint(
        lookup(game_stats_df.drop("at_bats"), schedule_df, "game_id", "inner")
    )

    player_groups = OrderedGroups.measure(player_games_df, ["player_id"], "game_no")
    hit_games_df = player_groups.running(
        player_games_df, blanks_before=sum_before(F.col("hits") == 0)
    ).filter("hits > 0")
    streaks_df = hit_games_df.groupBy("player_id", "blanks_before").agg(
        F.struct(
            F.count("*").alias("games"),
            F.min_by("game_id", "game_no").alias("first_game_id"),
            F.max_by("game_id", "game_no").alias("last_game_id"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        ).alias("streak")
    )
    longest_streak = F.expr(
        "max_by(streak, struct(streak.games, -blanks_before)) AS streak"
    )
    return (
        streaks_df.groupBy("player_id")
        .agg(longest_streak)
        .select("player_id", "streak.*")
    )
