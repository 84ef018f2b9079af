"""Derive each game's pitching decisions (win, loss and save), which the log does not record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.records import per_game
from scorebook.analytics.runners import extract_scored_runs, build_game_states
from scorebook.operators.ordered import OrderedGroups, next_non_null
from scorebook.storage import scratch_table

# Thresholds from the scoring rules for a starter's win and for a save.
STARTER_WIN_OUTS = 15
CLOSE_LEAD = 3
CLOSE_SAVE_OUTS = 3
LONG_SAVE_OUTS = 9

_TEAM_GAME_KEYS = ["game_id", "is_home_team"]


@per_game
def pitching_decisions(log: DataFrame, games: OrderedGroups) -> DataFrame:
    """Return the deciding play and pitchers of record for each non-tied game, with null where no pitcher qualifies."""
    states_df = scratch_table(build_game_states(log, games))
    return derive_pitcher_decisions(
        states_df, extract_scored_runs(states_df, games), games
    ).drop("home_won")


def derive_pitcher_decisions(
    states_df: DataFrame, runs_df: DataFrame, games: OrderedGroups
) -> DataFrame:
    """Derive pitching decisions from materialized game states and scored runs.

    The loss goes to the pitcher charged with the final go-ahead run, and the win to the winning
    team's pitcher at that point. If that is a starter with too few outs, the rules leave the choice
    to the scorer; this implementation picks the reliever with the most outs. The last pitcher earns a
    save after a long outing, or after entering with a small lead or the tying run on base, at bat or on deck.
    """
    deciding_run_expr = (
        "struct(is_home_team, record_id, own_pitcher_id, charged_pitcher_id)"
    )
    results_df = (
        runs_df.filter("is_home_team IS NOT NULL")
        .groupBy("game_id")
        .agg(
            F.expr("sum(if(is_home_team, 1, -1)) AS margin"),
            F.expr(
                f"max_by({deciding_run_expr}, if(takes_lead, record_id, NULL)) AS deciding"
            ),
        )
    )
    decided_games_df = (
        results_df.filter("margin != 0")
        .select("game_id", "deciding.*")
        .join(_get_pitcher_roles(states_df, games), _TEAM_GAME_KEYS, "left")
    )
    is_short_start = (
        f"own_pitcher_id = starter.player_id AND starter.outs < {STARTER_WIN_OUTS}"
    )
    is_save = f"""closer.entry.record_id > record_id AND NOT closer.player_id <=> winner AND (
        closer.outs >= {LONG_SAVE_OUTS}
        OR closer.outs >= {CLOSE_SAVE_OUTS} AND closer.entry.lead <= {CLOSE_LEAD}
        OR closer.outs >= 1 AND closer.entry.lead <= 2 + closer.entry.runners)"""
    return decided_games_df.selectExpr(
        "*", f"coalesce(if({is_short_start}, reliever, NULL), own_pitcher_id) AS winner"
    ).selectExpr(
        "game_id",
        "is_home_team AS home_won",
        "record_id AS deciding_record_id",
        "winner AS winning_pitcher_id",
        "charged_pitcher_id AS losing_pitcher_id",
        f"if({is_save}, closer.player_id, NULL) AS saving_pitcher_id",
    )


def _get_pitcher_roles(states_df: DataFrame, games: OrderedGroups) -> DataFrame:
    """Return the ``starter``, the ``reliever`` with the most outs, and the ``closer`` per game and team."""
    events_df = states_df.filter("takes_mound OR event_type = 'play'").selectExpr(
        "record_id",
        "game_id",
        "logged_side = takes_mound AS is_home_team",
        "if(takes_mound, player_id, pitcher_id) AS player_id",
        "takes_mound",
        "takes_mound AND own_pitcher_id IS NULL AS starts",
        "if(logged_side, home_lead, -home_lead) AS lead",
        "outs_on_play",
        "stated_runners_on",
    )
    events_df = games.running(
        events_df, runners=next_non_null(F.col("stated_runners_on"))
    )
    pitchers_df = (
        events_df.dropna(subset=["is_home_team", "player_id"])
        .groupBy(*_TEAM_GAME_KEYS, "player_id")
        .agg(
            F.expr("sum(outs_on_play) AS outs"),
            F.expr("any(starts) AS started"),
            F.expr("min(if(takes_mound, record_id, NULL)) AS entered"),
            F.expr(
                "max(if(takes_mound, struct(record_id, lead, coalesce(runners, 0) AS runners), NULL)) AS entry"
            ),
        )
    )
    return (
        pitchers_df.filter("entered IS NOT NULL")
        .groupBy(*_TEAM_GAME_KEYS)
        .agg(
            F.expr("min_by(struct(player_id, outs), entered) AS starter"),
            F.expr(
                "min_by(player_id, if(started, NULL, struct(-outs, entered))) AS reliever"
            ),
            F.expr("max_by(struct(player_id, outs, entry), entry.record_id) AS closer"),
        )
    )
