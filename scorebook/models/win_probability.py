"""Predict the home team's win probability from the inning, outs, base state and score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.records import per_game
from scorebook.analytics.states import replayed_plays
from scorebook.analytics.teams import game_scores
from scorebook.models.linear import fit_logistic
from scorebook.operators.joins import lookup
from scorebook.operators.ordered import OrderedGroups, sum_before
from scorebook.plans.seasons import game_calendar
from scorebook.storage import scratch_table

STATE_COLUMNS = ("inning", "is_home_team", "outs_before", "bases_before", "home_lead")

# The standard deviation of future runs grows with the square root of the outs remaining, so every
# advantage term, such as the lead or the baserunners, is normalised by that factor.
_OUTS_EXPR = "least(outs_before, 2)"
_OUTS_LEFT_EXPR = (
    f"6 * (9 - least(greatest(inning, 1), 9)) + if(is_home_team, 3, 6) - {_OUTS_EXPR}"
)
_BATTING_TEAM_SIGN = "if(is_home_team, 1, -1)"
_HOME_ADVANTAGE_TERMS = (
    "home_lead",
    "int(is_home_team)",
    f"{_BATTING_TEAM_SIGN} * {_OUTS_EXPR}",
    *(
        f"{_BATTING_TEAM_SIGN} * getbit(bases_before, {base}) * (4 - {_OUTS_EXPR})"
        for base in range(3)
    ),
)
FEATURES = tuple(
    f"{term} / sqrt({_OUTS_LEFT_EXPR} + 2)" for term in _HOME_ADVANTAGE_TERMS
)


def win_probability_model(log: DataFrame) -> DataFrame:
    """Train on earlier seasons and score every play of the latest season, excluding tied games.

    Training plays are pre-aggregated by game state, so the cost of fitting barely grows with
    input size. If there are no earlier seasons, every probability defaults to 0.5.
    """
    decided_games = (
        game_scores(log)
        .filter("winner != 'tie'")
        .join(game_calendar(log).filter("season IS NOT NULL"), "game_id")
    )
    results = decided_games.selectExpr(
        "game_id", "season", "winner = 'home' AS home_won"
    )
    # A shuffle hash join holds only one partition of results per task; a sort-merge join would sort all the plays.
    plays = scratch_table(
        lookup(
            _build_game_states(log), results.hint("shuffle_hash"), "game_id", "inner"
        )
    )
    latest_season = plays.agg(F.max("season")).first()[0]

    # States after a third out come from duplicate records and would only add noise.
    train_df = plays.filter(
        (F.col("season") < latest_season) & (F.col("outs_before") < 3)
    )
    states = train_df.groupBy(*STATE_COLUMNS).agg(
        F.count("*").alias("plays"), F.expr("avg(int(home_won)) AS share_won")
    )
    probability = fit_logistic(states, FEATURES, "share_won", "plays")
    return plays.filter(F.col("season") == latest_season).select(
        "record_id",
        "game_id",
        F.col("home_lead").cast("int"),
        "home_won",
        (F.lit(0.5) if probability is None else probability).alias("win_probability"),
    )


@per_game
def _build_game_states(log: DataFrame, games: OrderedGroups) -> DataFrame:
    plays = replayed_plays(log, games).select(
        "record_id", "game_id", *STATE_COLUMNS[:-1], "runs_on_play"
    )
    lead_delta = F.expr("if(is_home_team, runs_on_play, -runs_on_play)")
    return games.running(
        games.store_if_split(plays), home_lead=sum_before(lead_delta)
    ).drop("runs_on_play")
