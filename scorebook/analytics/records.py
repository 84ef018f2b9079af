"""A typed view of the log with a shared schema for plays, roster entries and adjustments.

Queries such as finding the pitcher for a play need records from several tables in log order.
This view scans the log once, whereas a union would scan it once per table.
"""

from collections.abc import Callable, Iterable
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.casts import to_boolean, to_integer
from scorebook.layout import ADJUSTMENT_KINDS, ROSTER_TAGS
from scorebook.operators.columns import filter_tags
from scorebook.operators.ordered import OrderedGroups, apply_per_group


def per_game[**P](
    compute: Callable[Concatenate[DataFrame, OrderedGroups, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Inject ``OrderedGroups``, keyed by game and ordered by record, as the decorated function's second argument."""

    @wraps(compute)
    def wrapper(log: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        return apply_per_group(
            log,
            "game_id",
            "record_id",
            lambda df, games: compute(df, games, *args, **kwargs),
        )

    return wrapper


def parse_typed_records(
    log: DataFrame, tags: Iterable[str] | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """Parse records, optionally filtered by ``tags``, into typed columns that are null where not applicable.

    ``setting`` is an adjustment's hand or base. ``keep`` lists additional log columns to pass through.
    """
    tag = F.col("event_type")
    is_play = tag.eqNullSafe("play")
    is_roster_entry = tag.isin(*ROSTER_TAGS)
    if tags is not None:
        log = filter_tags(log, tags)
    return log.select(
        "record_id",
        "game_id",
        "event_type",
        is_play.alias("is_play"),
        F.expr("if(event_type = 'play', col4, col2) AS player_id"),
        to_boolean(
            F.when(is_play, F.col("col3")).when(is_roster_entry, F.col("col4"))
        ).alias("is_home_team"),
        F.when(is_play, to_integer(F.col("col2"), "smallint")).alias("inning"),
        F.expr("if(event_type = 'play', col6, NULL) AS pitches"),
        F.expr("if(event_type = 'play', col7, NULL) AS play_description"),
        F.when(is_roster_entry, to_integer(F.col("col5"), "smallint")).alias(
            "batting_order"
        ),
        F.when(is_roster_entry, to_integer(F.col("col6"), "smallint")).alias(
            "fielding_position"
        ),
        F.when(tag.isin(*ADJUSTMENT_KINDS), F.col("col3")).alias("setting"),
        *keep,
    )
