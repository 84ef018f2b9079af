"""Forecast attendance from a home team effect and pre-game conditions.

The model is additive in log attendance. The number of teams grows with the input, so team effects
are joined from a lookup table; only the few condition features are fitted as coefficients.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.models.linear import fit_linear
from scorebook.operators.joins import lookup
from scorebook.plans.seasons import game_calendar
from scorebook.storage import checkpoint

CONDITION_FEATURES = (
    "int(dayofweek(game_date) IN (1, 7))",
    "int(daynight <=> 'night')",
    "if(temp BETWEEN 1 AND 130, temp - 70, 0)",
)

# Weight of the prior, in games, that shrinks each team's effect toward the league average.
PRIOR_GAMES = 0.5


def attendance_forecast(log: DataFrame) -> DataFrame:
    """Forecast attendance for every game of the latest season, training on recorded attendance from earlier ones."""
    calendar = game_calendar(log, ["attendance", "daynight", "temp"]).filter(
        "season IS NOT NULL"
    )
    games = checkpoint(
        calendar.withColumn(
            "attendance", F.expr("if(attendance > 0, attendance, NULL)")
        )
    )
    latest_season = games.agg(F.max("season")).first()[0]
    train_df = games.filter(
        (F.col("season") < latest_season) & F.col("attendance").isNotNull()
    )
    scoring_df = games.filter(F.col("season") == latest_season)
    output_cols = ["game_id", "home_team", "game_date", "attendance"]

    baseline = train_df.agg(F.avg(F.log("attendance"))).first()[0]
    if baseline is None:
        return scoring_df.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_attendance")
        )
    base_prediction = fit_linear(
        _with_home_team_effect(train_df, train_df, F.lit(baseline)),
        CONDITION_FEATURES,
        "log(attendance) - draw",
    )
    forecast = F.exp(base_prediction + F.col("draw")).alias("predicted_attendance")
    return _with_home_team_effect(scoring_df, train_df, base_prediction).select(
        *output_cols, forecast
    )


def _with_home_team_effect(
    games: DataFrame, train_df: DataFrame, baseline: Column
) -> DataFrame:
    """Add ``draw``: the home team's smoothed mean log-attendance residual from ``baseline``; 0 for unseen teams."""
    team_effect = F.sum(F.log("attendance") - baseline) / (F.count("*") + PRIOR_GAMES)
    return lookup(
        games, train_df.groupBy("home_team").agg(team_effect.alias("draw")), "home_team"
    ).fillna(0.0, ["draw"])
