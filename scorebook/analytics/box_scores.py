"""Box scores: one row of batting, fielding and pitching statistics per player and game.

Each play is expanded into credit rows, each holding stat increments for one player. These rows are
unioned and summed in a single aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.batting import PLAY_STAT_EXPRS
from scorebook.analytics.decisions import derive_pitcher_decisions
from scorebook.analytics.records import per_game
from scorebook.analytics.runners import extract_scored_runs, build_game_states
from scorebook.functions.notation import with_fielding
from scorebook.operators.ordered import OrderedGroups
from scorebook.plans.tables import game_rosters
from scorebook.storage import scratch_table

BATTING_STATS = (
    "plate_appearances",
    "at_bats",
    "hits",
    "doubles",
    "triples",
    "home_runs",
    "walks",
    "strikeouts",
)
SCORING_STATS = ("runs", "runs_batted_in")
FIELDING_STATS = ("putouts", "assists", "errors")
PITCHING_STAT_EXPRS = {
    "batters_faced": PLAY_STAT_EXPRS["plate_appearances"],
    "outs_pitched": "outs_on_play",
    "hits_allowed": PLAY_STAT_EXPRS["hits"],
    "walks_allowed": PLAY_STAT_EXPRS["walks"],
    "strikeouts_pitched": PLAY_STAT_EXPRS["strikeouts"],
}
PITCHER_RUN_STATS = ("runs_allowed", "earned_runs")

_PLAYER_GAME_KEYS = ["game_id", "is_home_team", "player_id"]
_DECISION_CODES = "WLS"


@per_game
def official_box_scores(log: DataFrame, games: OrderedGroups) -> DataFrame:
    """Return one row per player and game, with ``decision`` set to W, L or S for the pitchers of record.

    Includes every play with a logged side, even if its inning is missing.
    """
    states_df = scratch_table(build_game_states(log, games, fielders=True))
    plays_df = states_df.filter("event_type = 'play' AND logged_side IS NOT NULL")
    runs_df = scratch_table(extract_scored_runs(states_df, games))
    credits_df = game_rosters(log).selectExpr(
        *_PLAYER_GAME_KEYS, "event_type = 'start' AS started"
    )
    play_credit_dfs = (
        _batting_credits(plays_df),
        _pitching_credits(plays_df),
        _fielding_credits(plays_df),
    )
    for df in (
        *play_credit_dfs,
        _run_credits(runs_df),
        _decision_credits(derive_pitcher_decisions(states_df, runs_df, games)),
    ):
        credits_df = credits_df.unionByName(df, allowMissingColumns=True)
    agg_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (
            *BATTING_STATS,
            *SCORING_STATS,
            *FIELDING_STATS,
            *PITCHING_STAT_EXPRS,
            *PITCHER_RUN_STATS,
        )
    )
    grouped_credits = credits_df.dropna(subset=_PLAYER_GAME_KEYS).groupBy(
        *_PLAYER_GAME_KEYS
    )
    decision = F.get(F.lit(list(_DECISION_CODES)), F.min("decision")).alias("decision")
    return grouped_credits.agg(
        F.expr("count_if(started) > 0 AS started"), *agg_exprs, decision
    )


def _batting_credits(plays_df: DataFrame) -> DataFrame:
    return plays_df.selectExpr(
        *_PLAYER_GAME_KEYS,
        *(f"{PLAY_STAT_EXPRS[name]} AS {name}" for name in BATTING_STATS),
    )


def _pitching_credits(plays_df: DataFrame) -> DataFrame:
    return plays_df.filter("outcome != 'no_play'").selectExpr(
        "game_id",
        "NOT is_home_team AS is_home_team",
        "pitcher_id AS player_id",
        *(f"{expr} AS {name}" for name, expr in PITCHING_STAT_EXPRS.items()),
    )


def _fielding_credits(plays_df: DataFrame) -> DataFrame:
    position_expr = (
        "explode(array_distinct(concat(putouts, assists, errors))) AS position"
    )
    return (
        with_fielding(plays_df)
        .selectExpr("*", position_expr)
        .selectExpr(
            "game_id",
            "NOT is_home_team AS is_home_team",
            "fielders[int(position) - 1] AS player_id",
            *(
                f"size({name}) - size(array_remove({name}, position)) AS {name}"
                for name in FIELDING_STATS
            ),
        )
    )


def _run_credits(runs_df: DataFrame) -> DataFrame:
    stack_expr = """stack(3,
        is_home_team, runner_id, 1, 0, 0, 0,
        is_home_team, batter_id, 0, int(is_batted_in), 0, 0,
        NOT is_home_team, charged_pitcher_id, 0, 0, 1, int(is_earned)
    ) AS (is_home_team, player_id, runs, runs_batted_in, runs_allowed, earned_runs)"""
    return runs_df.selectExpr("game_id", stack_expr)


def _decision_credits(decisions_df: DataFrame) -> DataFrame:
    stack_expr = """stack(3,
        home_won, winning_pitcher_id, 0,
        NOT home_won, losing_pitcher_id, 1,
        home_won, saving_pitcher_id, 2
    ) AS (is_home_team, player_id, decision)"""
    return decisions_df.selectExpr("game_id", stack_expr)
