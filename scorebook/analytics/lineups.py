"""Lineup state at each play, accounting for substitutions, umpire changes and adjustments.

These are as-of joins, implemented as running aggregates over each game's interleaved records.
This takes one shuffle and avoids joining plays to roster rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.players import get_latest_players
from scorebook.analytics.records import per_game, parse_typed_records
from scorebook.functions.notation import with_outcomes
from scorebook.layout import ROSTER_TAGS
from scorebook.operators.joins import lookup
from scorebook.operators.ordered import (
    RunningAggregate,
    OrderedGroups,
    group_min,
    last_non_null,
    sum_after,
    sum_before,
    next_non_null,
)
from scorebook.plans.tables import is_umpire_change

# Maps each fielding position number in the rosters to its output column.
FIELDER_COLUMNS = {
    1: "pitcher_id",
    2: "catcher_id",
    3: "first_base_id",
    4: "second_base_id",
    5: "third_base_id",
    6: "shortstop_id",
    7: "left_field_id",
    8: "center_field_id",
    9: "right_field_id",
}

OPPOSING_PITCHER_EXPR = "CASE is_home_team WHEN true THEN away_pitcher WHEN false THEN home_pitcher END.player_id AS pitcher_id"


def current_pitcher_folds() -> dict[str, RunningAggregate]:
    """Return the running aggregates ``home_pitcher`` and ``away_pitcher`` over typed records.

    :data:`OPPOSING_PITCHER_EXPR` selects between them.
    """
    return {
        name: last_non_null(
            F.expr(
                f"if({side_condition} AND fielding_position = 1, struct(player_id), NULL)"
            )
        )
        for name, side_condition in (
            ("home_pitcher", "is_home_team"),
            ("away_pitcher", "NOT is_home_team"),
        )
    }


def with_pitchers(
    records: DataFrame, games: OrderedGroups, **aggregates: RunningAggregate
) -> DataFrame:
    """Add ``pitcher_id`` to each play in the typed records, computing any extra ``aggregates`` in the same pass."""
    return (
        games.running(records, **current_pitcher_folds(), **aggregates)
        .selectExpr("*", OPPOSING_PITCHER_EXPR)
        .drop(*current_pitcher_folds())
    )


def with_fielders(
    records: DataFrame, games: OrderedGroups, side: str = "is_home_team"
) -> DataFrame:
    """Add ``fielders`` to each play in the typed records: the player IDs at positions 1 to 9, null where unknown.

    ``side`` is the name of the column holding each record's side as originally logged.
    """
    fielder_aggs = {
        f"holder_{position}": last_non_null(
            F.expr(
                f"if(in_field IS NOT NULL AND fielding_position = {position}, struct(player_id), NULL)"
            )
        )
        for position in FIELDER_COLUMNS
    }
    fielders_df = games.refine("in_field").running(
        records.selectExpr("*", f"{side} != is_play AS in_field"), **fielder_aggs
    )
    return fielders_df.withColumn(
        "fielders", F.array(*(f"{name}.player_id" for name in fielder_aggs))
    ).drop("in_field", *fielder_aggs)


@per_game
def pitched_plays(
    log: DataFrame,
    games: OrderedGroups,
    tally: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return decoded plays with ``batter_id`` and ``pitcher_id``, optionally transformed by ``tally``.

    ``tally`` must process each game independently. It runs in the tasks that sorted the small games, before
    the union with any large games; grouping or joining by game after that would reshuffle all games.
    """
    records = parse_typed_records(log, ["play", *ROSTER_TAGS]).filter(
        "is_play OR fielding_position = 1"
    )
    plays_df = with_outcomes(
        with_pitchers(records, games).filter("is_play")
    ).withColumnRenamed("player_id", "batter_id")
    return tally(plays_df) if tally else plays_df


@per_game
def umpired_plays(
    log: DataFrame, games: OrderedGroups, positions: Mapping[int, str]
) -> DataFrame:
    """Return every play with its ``plate_umpire_id`` and a fielder column for each entry in ``positions``.

    Each game's records are partitioned by fielding side. Plate umpire records apply to every side,
    so they are replicated to each partition.
    """
    new_umpire_id = F.expr(
        r"nullif(regexp_extract(col2, r'\A[^,]*,[^,]*,umphome,([^,]*)'), '')"
    )
    is_umpire_info = F.expr(
        "event_type = 'info' AND col2 = 'umphome' AND col3 IS NOT NULL"
    )
    umpire_cols = {
        "new_umpire": F.when(is_umpire_change(), new_umpire_id),
        "listed_umpire": F.when(is_umpire_info, F.struct("record_id", "col3")),
    }
    tags = ["play", *(ROSTER_TAGS if positions else ())]
    records = log.filter(
        F.col("event_type").isin(tags) | is_umpire_info | is_umpire_change()
    ).withColumns(umpire_cols)
    sides_expr = "if(new_umpire IS NULL AND listed_umpire IS NULL, array(own_side), array(true, false, NULL))"
    records = parse_typed_records(records, keep=umpire_cols).selectExpr(
        "*", "is_home_team != is_play AS own_side"
    )
    fielder_aggs = {
        name: last_non_null(
            F.expr(
                f"if(fielding_position = {position} AND side = own_side, struct(player_id), NULL)"
            )
        )
        for position, name in positions.items()
    }
    records = games.refine("side").running(
        games.gather(records.selectExpr("*", f"explode({sides_expr}) AS side")),
        **fielder_aggs,
        new_umpire=last_non_null(F.col("new_umpire")),
        listed_umpire=group_min(F.col("listed_umpire")),
    )
    fielder_cols = {name: F.col(f"{name}.player_id") for name in fielder_aggs}
    plays_df = records.filter("is_play AND side <=> own_side")
    return plays_df.withColumns(
        {
            **fielder_cols,
            "plate_umpire_id": F.coalesce("new_umpire", "listed_umpire.col3"),
        }
    )


def plays_with_defense(log: DataFrame) -> DataFrame:
    """Return every play with its pitcher, the other eight fielders and the plate umpire."""
    plays_df = umpired_plays(log, FIELDER_COLUMNS)
    return plays_df.selectExpr(
        "record_id",
        "game_id",
        "player_id AS batter_id",
        *FIELDER_COLUMNS.values(),
        "plate_umpire_id",
    )


@per_game
def lineup_stints(log: DataFrame, games: OrderedGroups) -> DataFrame:
    """Return each roster entry with the next entry in its lineup slot and the number of plays it was active for."""
    records = games.running(
        parse_typed_records(log, ["play", *ROSTER_TAGS]),
        plays_left=sum_after(F.col("is_play")),
    )
    stint_cols = [
        "record_id",
        "game_id",
        "is_home_team",
        "batting_order",
        "player_id",
        "fielding_position",
    ]
    entries_df = records.filter(
        "is_home_team IS NOT NULL AND batting_order IS NOT NULL"
    ).select(*stint_cols, "plays_left")
    lineup_slots = games.refine("is_home_team", "batting_order")
    successor = next_non_null(F.struct("record_id", "player_id", "plays_left"))
    return lineup_slots.running(
        games.store_if_split(entries_df), successor=successor
    ).selectExpr(
        *stint_cols,
        "successor.record_id AS end_record_id",
        "successor.player_id AS next_player_id",
        "plays_left - coalesce(successor.plays_left, 0) AS plays",
    )


def plate_appearance_hands(log: DataFrame, players_df: DataFrame) -> DataFrame:
    """Resolve batter and pitcher handedness for each plate appearance.

    An adjustment applies to the game's next plate appearance if it matches that batter or pitcher.
    Otherwise handedness comes from the player register, and a switch hitter bats opposite the pitcher's hand.
    """
    # A shuffle hash join holds only one register partition per task; a sort-merge join would sort all plate appearances.
    register_df = get_latest_players(players_df).hint("shuffle_hash")
    appearances_df = _plate_appearances_with_hand_adjustments(log)
    appearances_df = lookup(
        appearances_df,
        register_df.selectExpr("player_id AS pitcher_id", "throws"),
        "pitcher_id",
    )
    appearances_df = lookup(
        appearances_df,
        register_df.selectExpr("player_id AS batter_id", "bats"),
        "batter_id",
    )
    default_bat_hand = "CASE WHEN bats IN ('L', 'R') THEN bats WHEN bats = 'B' THEN translate(pitch_hand, 'LR', 'RL') END"
    return appearances_df.selectExpr(
        "*", "coalesce(padj, if(throws IN ('L', 'R'), throws, NULL)) AS pitch_hand"
    ).selectExpr(
        "record_id",
        "game_id",
        "batter_id",
        "pitcher_id",
        f"coalesce(badj, {default_bat_hand}) AS bat_hand",
        "pitch_hand",
        "coalesce(badj, padj) IS NOT NULL AS adjusted",
    )


@per_game
def _plate_appearances_with_hand_adjustments(
    log: DataFrame, games: OrderedGroups
) -> DataFrame:
    """Return plate appearances with the handedness overrides from ``badj`` and ``padj`` records."""
    records = with_outcomes(
        parse_typed_records(log, ["play", *ROSTER_TAGS, "badj", "padj"])
    )
    # ``turn`` counts prior plate appearances, so an adjustment gets the same value as the next plate appearance.
    records = with_pitchers(
        records, games, turn=sum_before(F.col("is_plate_appearance"))
    )
    events_df = records.filter(
        "is_plate_appearance OR setting IN ('L', 'R') AND player_id IS NOT NULL"
    ).selectExpr(
        "record_id",
        "game_id",
        "turn",
        "is_play",
        "player_id AS batter_id",
        "if(is_play, pitcher_id, player_id) AS pitcher_id",
        "if(event_type = 'badj', setting, NULL) AS badj",
        "if(event_type = 'padj', setting, NULL) AS padj",
    )
    for tag, player_col in (("badj", "batter_id"), ("padj", "pitcher_id")):
        events_df = games.refine("turn", player_col).running(
            games.store_if_split(events_df), **{tag: last_non_null(F.col(tag))}
        )
    return events_df.filter("is_play")
