"""Pitching totals, pitcher workload and plate umpire called-strike rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.batting import PLAY_STAT_EXPRS, game_stat_aggregates
from scorebook.analytics.lineups import pitched_plays, umpired_plays
from scorebook.functions.notation import (
    explode_pitches,
    pitch_letters,
    with_moves,
    with_outcomes,
)
from scorebook.layout import UNKNOWN_PLAYER
from scorebook.plans.seasons import with_calendar
from scorebook.plans.tables import game_data
from scorebook.storage import checkpoint

OUTS_PER_GAME = 27


def pitching_lines(log: DataFrame) -> DataFrame:
    """Compute each pitcher's season totals from the plays, using scorer-reported earned runs."""
    stat_exprs = {
        "batters_faced": PLAY_STAT_EXPRS["plate_appearances"],
        "outs": "outs_on_play",
        **{name: PLAY_STAT_EXPRS[name] for name in ("hits", "walks", "strikeouts")},
    }
    plays_df = with_moves(pitched_plays(log)).selectExpr(
        "game_id",
        "pitcher_id",
        *(f"{expr} AS {name}" for name, expr in stat_exprs.items()),
    )
    earned_runs_df = game_data(log).filter("metric_type = 'er'")
    earned_runs_df = earned_runs_df.selectExpr(
        "game_id",
        "player_code AS pitcher_id",
        "greatest(metric_value, 0) AS earned_runs",
    )
    stat_names = [*stat_exprs, "earned_runs"]
    game_stats_df = (
        plays_df.unionByName(earned_runs_df, allowMissingColumns=True)
        .filter("pitcher_id IS NOT NULL")
        .groupBy("game_id", "pitcher_id")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in stat_names))
    )
    season_stats_df = (
        with_calendar(game_stats_df, log, "season")
        .groupBy("pitcher_id", "season")
        .agg(*game_stat_aggregates(*stat_names))
    )
    return season_stats_df.selectExpr(
        "*", f"try_divide({OUTS_PER_GAME} * earned_runs, outs) AS era"
    )


def pitcher_workload(log: DataFrame) -> DataFrame:
    """Compute rest days and rolling seven-day workload for each pitcher and date pitched.

    The window input has one row per pitcher and day, which bounds the size of each window partition.
    """

    def aggregate_by_game(plays_df: DataFrame) -> DataFrame:
        appearances_df = plays_df.filter(
            F.col("is_plate_appearance") & (F.col("pitcher_id") != UNKNOWN_PLAYER)
        )
        game_stats_df = appearances_df.groupBy("game_id", "pitcher_id").agg(
            F.count("*").alias("batters_faced"),
            F.sum(F.length(pitch_letters())).alias("pitches"),
        )
        return with_calendar(game_stats_df, log, "game_date")

    daily_stats_df = (
        pitched_plays(log, aggregate_by_game)
        .filter("game_date IS NOT NULL")
        .groupBy("pitcher_id", "game_date")
        .agg(
            F.sum("batters_faced").alias("batters_faced"),
            F.expr("coalesce(sum(pitches), 0) AS pitches"),
        )
    )
    epoch_day = F.unix_date("game_date")
    pitcher_window = Window.partitionBy("pitcher_id").orderBy(epoch_day)
    seven_day_window = pitcher_window.rangeBetween(-6, 0)
    return daily_stats_df.withColumns(
        {
            "rest_days": epoch_day - F.lag(epoch_day).over(pitcher_window) - 1,
            "batters_7_days": F.sum("batters_faced").over(seven_day_window),
            "pitches_7_days": F.sum("pitches").over(seven_day_window),
        }
    )


def umpire_call_rates(log: DataFrame) -> DataFrame:
    """Compare each plate umpire's called strikes with the all-umpire baseline for the same ball-strike counts."""
    appearances_df = with_outcomes(umpired_plays(log, positions={})).withColumnRenamed(
        "plate_umpire_id", "umpire_id"
    )
    appearances_df = appearances_df.filter(
        "is_plate_appearance AND umpire_id IS NOT NULL"
    )
    calls_df = explode_pitches(appearances_df, "game_id", "umpire_id").filter(
        "code IN ('B', 'C')"
    )
    ball_strike_keys = ["balls_before", "strikes_before"]
    call_totals_df = checkpoint(
        calls_df.groupBy("game_id", "umpire_id", *ball_strike_keys).agg(
            F.count("*").alias("calls"),
            F.expr("count_if(code = 'C') AS called_strikes"),
        )
    )
    # There are only twelve ball-strike counts, so this table is always small enough to broadcast.
    baseline_rates_df = F.broadcast(
        call_totals_df.groupBy(*ball_strike_keys).agg(
            F.expr("sum(called_strikes) / sum(calls) AS share")
        )
    )
    return (
        call_totals_df.join(baseline_rates_df, ball_strike_keys)
        .groupBy("umpire_id")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.sum("calls").alias("calls"),
            F.sum("called_strikes").alias("called_strikes"),
            F.expr("sum(calls * share) AS expected_strikes"),
        )
        .selectExpr("*", "called_strikes / calls AS strike_rate")
    )
