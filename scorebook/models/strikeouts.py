"""Predict the strikeout probability for a batter-pitcher matchup.

Each player's rate is shrunk toward the league rate, with a prior weight estimated from the between-player
variance (empirical Bayes). The two rates are then combined by adding their log odds relative to the league.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.lineups import pitched_plays
from scorebook.operators.joins import lookup
from scorebook.plans.seasons import with_calendar
from scorebook.storage import checkpoint, scratch_table

ROLE_COLUMNS = ("batter_id", "pitcher_id")

# Bounds on the weight of the league-rate prior, in plate appearances.
MIN_PRIOR, MAX_PRIOR = 10, 2000


def matchup_strikeout_model(log: DataFrame) -> DataFrame:
    """Train on earlier seasons and score every plate appearance of the latest season."""
    matchups = with_calendar(
        pitched_plays(log).filter("is_plate_appearance"), log, "season"
    ).filter("season IS NOT NULL")
    matchups = scratch_table(
        matchups.selectExpr(
            "record_id", *ROLE_COLUMNS, "outcome = 'strikeout' AS struck_out", "season"
        )
    )
    latest_season = matchups.agg(F.max("season")).first()[0]
    player_stats = checkpoint(
        matchups.filter(F.col("season") < latest_season)
        .unpivot("struck_out", list(ROLE_COLUMNS), "role", "player_id")
        .groupBy("role", "player_id")
        .agg(F.count("*").alias("turns"), F.count_if("struck_out").alias("strikeouts"))
    )
    league_rate, prior_weights = _estimate_league_rate_and_priors(player_stats)
    league_log_odds = math.log(league_rate / (1 - league_rate))

    scoring_df = matchups.filter(F.col("season") == latest_season)
    log_odds = F.lit(league_log_odds)
    for role in ROLE_COLUMNS:
        prior_weight = prior_weights.get(role, MAX_PRIOR)
        rate = (F.col("strikeouts") + prior_weight * league_rate) / (
            F.col("turns") + prior_weight
        )
        effects = player_stats.filter(F.col("role") == role).select(
            "player_id", F.log(rate / (1 - rate)) - league_log_odds
        )
        scoring_df = lookup(scoring_df, effects.toDF(role, f"{role}_effect"), role)
        log_odds += F.coalesce(f"{role}_effect", F.lit(0.0))
    probability = F.least(1 / (1 + F.exp(-log_odds)), F.lit(1 - 1e-9))
    return scoring_df.select(
        "record_id",
        *ROLE_COLUMNS,
        "struck_out",
        probability.alias("strikeout_probability"),
    )


def _estimate_league_rate_and_priors(
    player_stats: DataFrame,
) -> tuple[float, dict[str, float]]:
    """Estimate the league strikeout rate and each role's prior weight by the method of moments."""
    role_stats = (
        player_stats.groupBy("role")
        .agg(
            F.count("*").alias("players"),
            F.sum("turns").alias("turns"),
            F.sum("strikeouts").alias("strikeouts"),
            F.expr("sum(strikeouts / turns * strikeouts) AS squares"),
        )
        .collect()
    )
    league_rate, prior_weights = 0.5, {}
    for stats in role_stats:
        league_rate = (stats.strikeouts + 0.5) / (stats.turns + 1)
        within_variance = league_rate * (1 - league_rate)
        sum_of_squares = stats.squares - stats.strikeouts**2 / stats.turns
        between_variance = (
            sum_of_squares - (stats.players - 1) * within_variance
        ) / stats.turns
        prior_weights[stats.role] = max(
            within_variance / max(between_variance, within_variance / MAX_PRIOR),
            MIN_PRIOR,
        )
    return league_rate, prior_weights
