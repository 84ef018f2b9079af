"""Player run values based on the change in run expectancy over each plate appearance (RE24)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.records import per_game
from scorebook.analytics.states import HALF_INNING_KEYS, replayed_plays
from scorebook.operators.joins import materialize_lookup_table
from scorebook.operators.ordered import OrderedGroups, next_non_null
from scorebook.plans.seasons import with_calendar
from scorebook.storage import scratch_table

# States are encoded as outs * 8 + bases, so values at or above this have at least three outs.
_INNING_END_STATE = 24


def player_run_values(log: DataFrame) -> DataFrame:
    """Compute runs above average per season for each batter and pitcher.

    A play's run value is the runs scored plus the season's run expectancy after the play, minus that
    before it. The value is null if a required state never occurred in a complete half-inning that season.
    """
    transitions = scratch_table(
        with_calendar(_plate_appearance_transitions(log), log, "season").drop("game_id")
    )
    state_expectancy = (
        transitions.filter(f"outs = 3 AND state < {_INNING_END_STATE}")
        .groupBy("season", "state")
        .agg(F.avg("runs_to_end"))
    )
    expectancy_map = F.map_from_entries(
        F.collect_list(F.struct(*state_expectancy.columns[1:]))
    )
    season_lookup = materialize_lookup_table(
        state_expectancy.groupBy(F.col("season").alias("rated_season")).agg(
            expectancy_map.alias("worth")
        )
    )
    next_expectancy_sql = (
        f"if(next_state < {_INNING_END_STATE}, try_element_at(worth, next_state), 0)"
    )
    plays = transitions.join(
        season_lookup, F.expr("season <=> rated_season"), "left"
    ).selectExpr(
        "*",
        f"runs_on_play + {next_expectancy_sql} - try_element_at(worth, state) AS gain",
    )
    unpivot_roles_sql = "stack(2, 'batter', batter_id, gain, 'pitcher', pitcher_id, -gain) AS (role, player_id, value)"
    return (
        plays.selectExpr("season", unpivot_roles_sql)
        .filter("player_id IS NOT NULL")
        .groupBy("role", "player_id", "season")
        .agg(
            F.count("*").alias("plate_appearances"),
            F.count("value").alias("valued_plays"),
            F.round(F.sum("value"), 9).alias("run_value"),
        )
    )


@per_game
def _plate_appearance_transitions(log: DataFrame, games: OrderedGroups) -> DataFrame:
    play_columns = ["batter_id", "pitcher_id", "runs_on_play", "runs_to_end", "outs"]
    state_sql = "outs_before * 8L + bases_before AS state"
    plays = replayed_plays(log, games, with_players=True).selectExpr(
        "record_id",
        "game_id",
        *HALF_INNING_KEYS,
        "is_plate_appearance",
        *play_columns,
        state_sql,
    )
    plays = games.refine(*HALF_INNING_KEYS).running(
        games.store_if_split(plays), next_state=next_non_null(F.col("state"))
    )
    return plays.filter("is_plate_appearance").select(
        "game_id", *play_columns, "state", "next_state"
    )
