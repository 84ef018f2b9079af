"""Log-wide summaries that use map-side aggregation to avoid shuffling a whole season to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.plays import plate_appearances
from scorebook.functions.notation import pitch_letters
from scorebook.operators.rows import append_null_row
from scorebook.plans.seasons import game_calendar, with_calendar
from scorebook.plans.tables import game_events
from scorebook.storage import checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_by_season(log: DataFrame) -> DataFrame:
    """Estimate distinct batters, descriptions and pitch sequences per season, merging sketches for overall counts."""
    source_columns = {
        "batters": "player_id",
        "descriptions": "play_description",
        "pitch_sequences": "pitches",
    }
    plays = with_calendar(game_events(log), log, "season").select(
        "game_id", "season", *source_columns.values()
    )
    # Hash the values first because the sketch ignores empty strings.
    sketch_aggs = (
        F.expr(
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS}) AS {name}"
        )
        for name, column in source_columns.items()
    )
    season_sketches = (
        append_null_row(plays)
        .groupBy("season")
        .agg(F.count("game_id").alias("plays"), *sketch_aggs)
    )
    estimates = season_sketches.rollup("season").agg(
        F.expr("if(grouping(season) = 0, 'season', 'all') AS level"),
        F.sum("plays").alias("plays"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in source_columns
        ),
    )
    return estimates.filter("plays > 0 OR level = 'all'").select(
        "level", "season", "plays", *source_columns
    )


def approx_game_quantiles(log: DataFrame) -> DataFrame:
    """Estimate quantiles of attendance, game duration and temperature per season, using only known (positive) values."""
    measures = ["attendance", "timeofgame", "temp"]
    values = (
        game_calendar(log, measures)
        .unpivot("season", measures, "measure", "value")
        .filter("value > 0")
    )
    season_quantiles = values.groupBy("season", "measure").agg(
        F.count("*").alias("games"),
        F.percentile_approx("value", list(QUANTILES.values())).alias("quantiles"),
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return season_quantiles.selectExpr("season", "measure", "games", *quantile_exprs)


def frequent_pitch_sequences(
    log: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """List pitch sequences that occur in at least ``1 / support_denominator`` of plate appearances with pitch data.

    Frequent sequences are combined map-side, so exact counts cost little more than a sketch.
    """
    by_sequence = plate_appearances(log).groupBy(pitch_letters().alias("sequence"))
    counts = checkpoint(by_sequence.agg(F.count("*").alias("occurrences"))).filter(
        "sequence != ''"
    )
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.filter(
        F.col("occurrences") * support_denominator >= total
    ).withColumn("total", F.lit(total).cast("bigint"))
