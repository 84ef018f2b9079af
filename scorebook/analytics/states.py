"""Base-out states before each play and the run expectancy of each state."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.lineups import with_pitchers
from scorebook.analytics.records import per_game, parse_typed_records
from scorebook.functions.notation import BASES, RUNNERS, with_moves, with_outcomes
from scorebook.layout import ROSTER_TAGS
from scorebook.operators.ordered import (
    RunningAggregate,
    OrderedGroups,
    last_non_null,
    sum_after,
    sum_before,
    next_non_null,
)
from scorebook.plans.seasons import with_calendar

HALF_INNING_KEYS = ("inning", "is_home_team")

_STATE_COLUMNS = ("outs_before", "bases_before")


def half_inning_backfill_folds() -> dict[str, RunningAggregate]:
    """Return running aggregates that backfill the half-inning of non-play records from the next play."""
    return {
        name: next_non_null(F.expr(f"if(is_play, {name}, NULL)"), inclusive=True)
        for name in HALF_INNING_KEYS
    }


def drop_plays_without_half_inning(records: DataFrame) -> DataFrame:
    """Drop plays with a null inning or side."""
    return records.where(
        "NOT is_play OR inning IS NOT NULL AND is_home_team IS NOT NULL"
    )


def with_base_moves(records: DataFrame) -> DataFrame:
    """Add runner moves to parsed records, treating a ``radj`` record as a batter advancing to the given base."""
    batter_destination_sql = (
        "if(event_type = 'radj' AND setting IN ('1', '2', '3'), setting, to_B)"
    )
    return with_moves(records).withColumn("to_B", F.expr(batter_destination_sql))


def base_occupancy_folds() -> dict[str, RunningAggregate]:
    """Return running aggregates for the occupancy flags ``on_1`` to ``on_3``, null until a move involves the base.

    Occupancy only changes when a runner reaches or leaves a base, so the latest such move
    determines it and the half-inning needs no sequential replay.
    """
    destinations_sql = ", ".join(f"to_{runner}" for runner in RUNNERS)
    return {
        f"on_{base}": last_non_null(
            F.expr(
                f"CASE WHEN '{base}' IN ({destinations_sql}) THEN true WHEN to_{base} > '' THEN false END"
            )
        )
        for base in BASES
    }


def replayed_plays(
    log: DataFrame, games: OrderedGroups, with_players: bool = False
) -> DataFrame:
    """Return the columns of :func:`base_out_states`, plus ``is_plate_appearance`` and the half-inning's ``outs``.

    ``with_players`` adds ``batter_id`` and ``pitcher_id`` in the same shuffle.
    """
    player_columns = ["batter_id", "pitcher_id"] if with_players else []
    records = drop_plays_without_half_inning(
        parse_typed_records(
            log, ["play", "radj", *(ROSTER_TAGS if with_players else ())]
        )
    )
    if with_players:
        records = with_pitchers(records, games, **half_inning_backfill_folds()).where(
            "event_type IN ('play', 'radj')"
        )
    else:
        records = games.running(records, **half_inning_backfill_folds())
    records = records.withColumnRenamed("player_id", "batter_id").select(
        "record_id",
        "game_id",
        *HALF_INNING_KEYS,
        "event_type",
        "setting",
        "play_description",
        *player_columns,
    )
    moves = with_base_moves(with_outcomes(records))
    moves = moves.drop(
        "setting", "play_description", "outcome", "is_at_bat", "hit_bases"
    )
    outs, runs = F.col("outs_on_play"), F.col("runs")
    states = games.refine(*HALF_INNING_KEYS).running(
        games.store_if_split(moves),
        **base_occupancy_folds(),
        outs_before=sum_before(outs),
        outs_to_end=sum_after(outs, inclusive=True),
        runs_to_end=sum_after(runs, inclusive=True),
    )
    return states.where("event_type = 'play'").selectExpr(
        "record_id",
        "game_id",
        *HALF_INNING_KEYS,
        "int(outs_before) AS outs_before",
        "if(on_1, 1, 0) + if(on_2, 2, 0) + if(on_3, 4, 0) AS bases_before",
        "outs_on_play",
        "runs AS runs_on_play",
        "int(runs_to_end) AS runs_to_end",
        "is_plate_appearance",
        "outs_before + outs_to_end AS outs",
        *player_columns,
    )


def base_out_states(log: DataFrame) -> DataFrame:
    """Return each play's starting outs, base bitmask (1, 2, 4 for first to third) and remaining half-inning runs."""
    return per_game(replayed_plays)(log).drop("is_plate_appearance", "outs")


def run_expectancy(log: DataFrame) -> DataFrame:
    """Average the runs from each plate appearance to the end of a complete half-inning, per season and state."""
    plate_appearances = _filter_complete_half_innings(
        per_game(replayed_plays)(log)
    ).where("is_plate_appearance")
    return (
        with_calendar(plate_appearances, log, "season")
        .groupBy("season", *_STATE_COLUMNS)
        .agg(
            F.count("*").alias("plate_appearances"),
            F.avg("runs_to_end").alias("expected_runs"),
            F.expr("avg(int(runs_to_end > 0)) AS score_chance"),
        )
    )


def markov_run_expectancy(log: DataFrame) -> DataFrame:
    """Compute run expectancy per season and state from a Markov chain of the observed transitions.

    Spark aggregates the plays to at most 24 x 25 distinct transitions per season, so each task
    only has to solve a small linear system.
    """

    def solve_season(transitions: pd.DataFrame) -> pd.DataFrame:
        totals = transitions.groupby("state", as_index=False)[
            ["transitions", "runs"]
        ].sum()
        state_index = pd.Index(totals["state"])
        non_terminal = transitions.dropna(subset="next_state")
        coefficients = np.diag(totals["transitions"].to_numpy(float))
        coefficients[
            state_index.get_indexer(non_terminal["state"]),
            state_index.get_indexer(non_terminal["next_state"]),
        ] -= non_terminal["transitions"]
        expected_runs = np.linalg.solve(
            coefficients, totals.pop("runs").to_numpy(float)
        )
        return totals.assign(
            season=transitions["season"].iloc[0],
            expected_runs=expected_runs.clip(min=0),
        )

    return (
        with_calendar(_build_state_transitions(log), log, "season")
        .groupBy("season", "state", "next_state")
        .agg(F.count("*").alias("transitions"), F.sum("runs_on_play").alias("runs"))
        .groupBy("season")
        .applyInPandas(
            solve_season,
            "season int, state int, transitions bigint, expected_runs double",
        )
        .selectExpr(
            "season",
            "int(state div 8) AS outs_before",
            "state % 8 AS bases_before",
            "transitions",
            "expected_runs",
        )
    )


@per_game
def _build_state_transitions(log: DataFrame, games: OrderedGroups) -> DataFrame:
    plays = _filter_complete_half_innings(replayed_plays(log, games)).selectExpr(
        "record_id",
        "game_id",
        *HALF_INNING_KEYS,
        "outs_before * 8 + bases_before AS state",
        "runs_on_play",
    )
    return games.refine(*HALF_INNING_KEYS).running(
        games.store_if_split(plays), next_state=next_non_null(F.col("state"))
    )


def _filter_complete_half_innings(plays: DataFrame) -> DataFrame:
    """Drop incomplete or duplicated half-innings and any plays logged after the third out."""
    return plays.where("outs = 3 AND outs_before < 3")
