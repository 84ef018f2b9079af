"""Build the game calendar, and partition plays so that each season can be read or overwritten independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.casts import to_logged_date, to_logged_timestamp
from scorebook.layout import INFO_TYPES
from scorebook.operators.columns import cast_columns
from scorebook.operators.joins import lookup
from scorebook.plans.tables import game_events, game_info
from scorebook.sinks.warehouse import Warehouse, replace_partitions

PLAYS_BY_SEASON = "plays_by_season"

# Number of salt buckets per season. Adaptive query execution splits the large ones further.
_BUCKETS_PER_SEASON = 8

# Maps each calendar column to its source info key.
_CALENDAR_KEYS = {
    "game_date": "date",
    "season": "date",
    "input_time": "inputtime",
    "home_team": "hometeam",
    "away_team": "visteam",
    "site": "site",
}


def game_calendar(log: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the date, season, input time, teams and site of each game that has info records.

    Unlike ``game_info``, this also parses slash-separated dates. ``extra_keys`` lists additional
    ``game_info`` columns to fetch in the same pass.
    """
    raw_info = game_info(
        log,
        typed=False,
        keys=["date", "inputtime", "hometeam", "visteam", "site", *extra_keys],
    )
    calendar = raw_info.withColumn("game_date", to_logged_date(F.col("date"))).select(
        "game_id",
        "game_date",
        F.year("game_date").alias("season"),
        to_logged_timestamp(F.col("inputtime")).alias("input_time"),
        F.col("hometeam").alias("home_team"),
        F.col("visteam").alias("away_team"),
        "site",
        *extra_keys,
    )
    types = {
        dtype: cols
        for dtype, keys in INFO_TYPES.items()
        if (cols := [key for key in keys if key in extra_keys])
    }
    return cast_columns(calendar, types)


def with_calendar(df: DataFrame, log: DataFrame, *columns: str) -> DataFrame:
    """Left join calendar columns onto ``df`` by ``game_id``. They are null for games without info records."""
    # The pivot sorts all of a task's input records, so filter out unneeded keys during the scan.
    filtered_log = log.filter(
        F.col("col2").isin([_CALENDAR_KEYS[name] for name in columns])
    )
    # A shuffle hash join holds only one partition of games per task; a sort-merge join would sort all their rows.
    return lookup(
        df,
        game_calendar(filtered_log).select("game_id", *columns).hint("shuffle_hash"),
        "game_id",
    )


def plays_with_seasons(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Enrich each play with its game's season, date and site, and the batting and fielding teams."""
    return lookup(game_events(log), calendar, "game_id").selectExpr(
        "record_id",
        "game_id",
        "season",
        "game_date",
        "site",
        "CASE is_home_team WHEN true THEN home_team WHEN false THEN away_team END AS batting_team",
        "CASE is_home_team WHEN true THEN away_team WHEN false THEN home_team END AS fielding_team",
        "inning",
        "player_id",
        "play_description",
    )


def publish_all_seasons(plays: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the plays table, partitioned by season, and publish a view over all partitions."""
    warehouse.write(PLAYS_BY_SEASON, _cluster_by_season(plays), partition_by="season")
    return warehouse.view(PLAYS_BY_SEASON, plays.schema).select(*plays.columns)


def replace_season(
    plays: DataFrame, warehouse: Warehouse, season: int | None
) -> DataFrame:
    """Overwrite one season's partition from ``plays``, leaving the others untouched, and refresh the view."""
    season_plays = _cluster_by_season(plays.filter(F.col("season").eqNullSafe(season)))
    table = warehouse.table(PLAYS_BY_SEASON)
    replace_partitions(season_plays, table.path(table.live_versions()[0]), "season")
    return warehouse.view(PLAYS_BY_SEASON, plays.schema).select(*plays.columns)


def _cluster_by_season(plays: DataFrame) -> DataFrame:
    """Rebalance by season and salt, to write few files without sending a whole season to one task.

    Consecutive plays stay together, so they compress well.
    """
    salt = F.pmod(F.shiftright("record_id", 10), F.lit(_BUCKETS_PER_SEASON))
    return (
        plays.withColumn("share", salt)
        .hint("rebalance", "season", "share")
        .drop("share")
    )
