"""Estimate game duration from event counts to impute missing durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.records import parse_typed_records
from scorebook.functions.notation import pitch_letters, with_outcomes
from scorebook.models.linear import fit_huber
from scorebook.plans.seasons import game_calendar
from scorebook.quality.games import compute_game_completeness
from scorebook.storage import checkpoint

# Plate appearances without pitch data are counted separately, as a proxy for their missing pitch counts.
FEATURES = (
    "pitches",
    "pitched_turns",
    "unpitched_turns",
    "other_plays",
    "pitching_changes",
    "other_changes",
)


def game_duration_model(log: DataFrame) -> DataFrame:
    """Predict every complete game's duration, training on those with a recorded duration before the latest season.

    Recorded durations are not screened for outliers. Huber loss limits the influence of data entry errors.
    """
    records = with_outcomes(parse_typed_records(log))
    records = records.withColumn(
        "thrown", F.when(F.col("is_plate_appearance"), F.length(pitch_letters()))
    )
    features_df = compute_game_completeness(
        records,
        F.expr("coalesce(sum(thrown), 0) AS pitches"),
        F.expr("count_if(thrown > 0) AS pitched_turns"),
        F.expr(
            "count_if(is_plate_appearance) - count_if(thrown > 0) AS unpitched_turns"
        ),
        F.expr("count_if(outcome = 'running') AS other_plays"),
        F.expr(
            "count_if(event_type = 'sub' AND fielding_position = 1) AS pitching_changes"
        ),
        F.expr(
            "count_if(event_type = 'sub' AND fielding_position != 1) AS other_changes"
        ),
    ).filter("status = 'complete'")
    calendar = game_calendar(log, ["timeofgame"]).filter("season IS NOT NULL")
    minutes_expr = "if(timeofgame > 0, int(timeofgame), NULL) AS minutes"
    games = checkpoint(
        features_df.join(calendar, "game_id").selectExpr(
            "game_id", "season", minutes_expr, *FEATURES
        )
    )
    latest_season = games.agg(F.max("season")).first()[0]

    games = games.withColumn(
        "is_training", F.col("minutes").isNotNull() & (F.col("season") < latest_season)
    )
    prediction = fit_huber(games.filter("is_training"), FEATURES, "minutes")
    predicted_minutes = (
        F.lit(None).cast("double")
        if prediction is None
        else F.greatest(prediction, F.lit(1.0))
    )
    return games.select(
        "game_id",
        "season",
        "minutes",
        "is_training",
        predicted_minutes.alias("predicted_minutes"),
    )
