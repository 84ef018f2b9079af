"""Builders for the seven typed tables derived from a staged log.

Every builder is a function of the log. ``keep`` lists additional log columns to pass through,
such as a record's delivery id, and ``typed=False`` leaves all values as raw strings.
Invalid values become null; they never cause a row to be dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.maps import tagged_map
from scorebook.layout import (
    ADJUSTMENT_KINDS,
    FIELDS,
    INFO_TYPES,
    ROSTER_TAGS,
    UMPIRE_CHANGE_MARK,
)
from scorebook.operators.columns import (
    cast_columns,
    filter_contains,
    filter_not_contains,
    filter_tag,
    filter_tags,
    project,
    rename_columns,
    split_to_columns,
)
from scorebook.operators.pivot import PivotKeys, find_pivot_keys, pivot_attributes

# The columns to cast in each table, by target type. All other columns are strings.
COLUMN_TYPES = {
    "game_events": {"smallint": ["inning"], "boolean": ["is_home_team"]},
    "game_info": INFO_TYPES,
    "game_data": {"smallint": ["metric_value"]},
    "game_rosters": {
        "boolean": ["is_home_team"],
        "smallint": ["batting_order", "fielding_position"],
    },
    "umpire_change_events": {"smallint": ["inning"]},
}

TYPED_INFO_KEYS = tuple(key for keys in INFO_TYPES.values() for key in keys)


def game_events(
    log: DataFrame, keep: Sequence[str] = (), typed: bool = True
) -> DataFrame:
    """Return one row per play. The count, pitches and description stay in scoring notation."""
    fields = [
        "inning",
        "is_home_team",
        "player_id",
        "count",
        "pitches",
        "play_description",
    ]
    plays = _alias_fields(
        filter_tag(log, "play"), ["record_id", "game_id"], fields, keep
    )
    return cast_columns(plays, COLUMN_TYPES["game_events"] if typed else {})


def game_info(
    log: DataFrame,
    keep: Sequence[str] = (),
    typed: bool = True,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot info records to one row per game and one column per key, taking each key's first non-null value.

    The keys are inferred from the data unless ``keys`` is given. Games without info records are omitted.
    """
    group_columns = ["game_id", *keep]
    if keys is None:
        keys = find_info_keys(log, keep).columns
    pivoted = pivot_attributes(
        filter_tag(log, "info"), group_columns, "col2", "col3", "record_id", keys
    )
    types = {
        dtype: [key for key in names if key in keys]
        for dtype, names in INFO_TYPES.items()
    }
    return cast_columns(pivoted, types if typed else {})


def find_info_keys(log: DataFrame, keep: Sequence[str] = ()) -> PivotKeys:
    """Find the pivot keys for ``game_info``. Typed keys are always included, so consumers can rely on them."""
    return find_pivot_keys(
        filter_tag(log, "info"), ["game_id", *keep], "col2", always=TYPED_INFO_KEYS
    )


def game_data(
    log: DataFrame, keep: Sequence[str] = (), typed: bool = True
) -> DataFrame:
    """Return one row per recorded player metric, such as earned runs."""
    metrics = _alias_fields(
        filter_tag(log, "data"),
        ["game_id"],
        ["metric_type", "player_code", "metric_value"],
        keep,
    )
    return cast_columns(metrics, COLUMN_TYPES["game_data"] if typed else {})


def game_rosters(
    log: DataFrame, keep: Sequence[str] = (), typed: bool = True
) -> DataFrame:
    """Return one row per starting player and per substitution."""
    fields = [
        "player_id",
        "player_name",
        "is_home_team",
        "batting_order",
        "fielding_position",
    ]
    entries = _alias_fields(
        filter_tags(log, ROSTER_TAGS),
        ["game_id", "record_id", "event_type"],
        fields,
        keep,
    )
    return cast_columns(entries, COLUMN_TYPES["game_rosters"] if typed else {})


def umpire_change_events(
    log: DataFrame, keep: Sequence[str] = (), typed: bool = True
) -> DataFrame:
    """Return one row per record, of any tag, that mentions an umpire change, with details parsed from its text."""
    parsed = split_to_columns(
        filter_contains(log, "col2", UMPIRE_CHANGE_MARK), "col2", width=4
    )
    details = {
        name: F.col(f"csv{index}")
        for index, name in enumerate(["inning", "position", "umpire_id"], start=1)
    }
    changes = project(parsed, "record_id", "game_id", *details, *keep, **details)
    return cast_columns(changes, COLUMN_TYPES["umpire_change_events"] if typed else {})


def comments(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per comment that has text, excluding umpire changes."""
    comment_records = filter_not_contains(
        filter_tag(log, "com"), "col2", UMPIRE_CHANGE_MARK
    )
    return _alias_fields(comment_records, ["record_id", "game_id"], ["comment"], keep)


def adjustments(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per adjustment, with a map whose keys depend on the adjustment type."""
    details = tagged_map(
        F.col("event_type"), [F.col("col2"), F.col("col3")], ADJUSTMENT_KINDS
    )
    records = filter_tags(log, ADJUSTMENT_KINDS)
    return records.select(
        "record_id",
        "game_id",
        "event_type",
        details.alias("adjustment_events_map"),
        *keep,
    )


def is_umpire_change() -> Column:
    """Return a predicate for the staged records that belong in ``umpire_change_events``; never null."""
    return F.col("col2").contains(UMPIRE_CHANGE_MARK).eqNullSafe(True)


def is_comment() -> Column:
    """Return a predicate for the staged records that belong in ``comments``; never null."""
    return F.col("event_type").eqNullSafe("com") & F.col("col2").contains(
        UMPIRE_CHANGE_MARK
    ).eqNullSafe(False)


def _alias_fields(
    df: DataFrame,
    leading_cols: Sequence[str],
    aliases: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Rename the fields after the tag to ``aliases`` by position, and drop the remaining fields."""
    alias_by_field = dict(zip(FIELDS[1:], aliases))
    return rename_columns(
        df.select(*leading_cols, *alias_by_field, *keep), alias_by_field
    )
