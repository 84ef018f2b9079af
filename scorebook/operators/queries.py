"""Entry points that each apply a single operator to a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook import storage
from scorebook.functions import maps
from scorebook.functions.text import has_text
from scorebook.layout import (
    ADJUSTMENT_KINDS,
    HEADER_TAG,
    INFO_TYPES,
    ROSTER_TAGS,
    UMPIRE_CHANGE_MARK,
)
from scorebook.operators import blocks, columns, rows
from scorebook.plans import tables
from scorebook.sinks import csv, warehouse
from scorebook.sinks.jdbc import JdbcSink
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.lines import header_key, is_header, filter_log_files
from scorebook.sources.tables import read_staged_log, read_table

logger = logging.getLogger(__name__)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value of a typed game attribute alongside its cast result."""
    keys_by_type = {**INFO_TYPES, "boolean": ["usedh"]}
    column_by_type = {
        "smallint": "as_short",
        "int": "as_int",
        "boolean": "as_boolean",
        "date": "as_date",
        "timestamp": "as_timestamp",
    }
    key, value = F.col("col2"), F.col("col3")
    info_df = columns.filter_tag(read_staged_log(spark, data_dir), "info")
    info_df = info_df.filter(
        key.isin(*(name for keys in keys_by_type.values() for name in keys))
    )
    raw_values = {
        name: F.when(key.isin(*keys_by_type[dtype]), value)
        for dtype, name in column_by_type.items()
    }
    raw_values = columns.project(
        info_df, "record_id", info_key=key, raw_value=value, **raw_values
    )
    return columns.cast_columns(
        raw_values, {dtype: [name] for dtype, name in column_by_type.items()}
    )


def pivot_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the game attributes as a wide table of strings, and return a profile of its columns.

    Keys dropped because of name collisions are logged and written to a separate table.
    """
    log = read_staged_log(spark, data_dir)
    output = Warehouse.at(spark, output_dir)
    keys = tables.find_info_keys(log)
    if keys.clashes:
        logger.warning("keys left out because their names clash: %s", keys.clashes)
    output.write("game_attributes_left_out", keys.clash_report(spark))
    wide_df = output.write(
        "game_attributes", tables.game_info(log, typed=False, keys=keys.columns)
    )
    cells = wide_df.select(
        F.posexplode(F.array(*map(columns.column, keys.columns))).alias("index", "cell")
    )
    placeholder_cells = spark.range(0, len(keys.columns), 1, 1).selectExpr(
        "int(id)", "NULL"
    )
    profile = (
        cells.filter("cell IS NOT NULL")
        .union(placeholder_cells)
        .groupBy("index")
        .agg(
            F.count("cell").alias("filled_games"),
            F.count_distinct("cell").alias("distinct_values"),
        )
    )
    column_name = F.get(F.lit(keys.columns), "index").alias("column_name")
    return profile.select(
        column_name, F.expr("index + 1 AS position"), "filled_games", "distinct_values"
    )


def split_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split umpire change text into as many columns as needed, then unpivot to one row per cell."""
    umpire_changes = columns.filter_contains(
        read_staged_log(spark, data_dir), "col2", UMPIRE_CHANGE_MARK
    )
    wide_df = columns.split_to_columns(
        umpire_changes.select("record_id", "col2"), "col2"
    ).drop("col2")
    value_cols = wide_df.columns[1:]
    cells = F.map_from_arrays(
        F.lit(value_cols).cast("array<string>"),
        F.array(*value_cols).cast("array<string>"),
    )
    return wide_df.select("record_id", F.explode(cells).alias("column_name", "value"))


def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged log."""
    return read_staged_log(spark, data_dir)


def write_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the rosters to a plain Parquet directory, overwriting any existing copy, and read them back."""
    rosters = tables.game_rosters(read_staged_log(spark, data_dir))
    return warehouse.write_parquet(
        rosters, Warehouse.at(spark, output_dir).path("game_rosters_parquet")
    )


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view over the staged log's files without copying them, and count records per tag in SQL."""
    warehouse.publish_view(spark, "staged_log", f"{data_dir}/staged_records.parquet")
    return spark.sql(
        "SELECT event_type, count(*) AS records FROM staged_log GROUP BY event_type"
    )


def write_jdbc(
    spark: SparkSession, data_dir: str, database: JdbcSink | None = None
) -> DataFrame:
    """Load the adjustments into a database, with maps serialized to JSON, and read them back."""
    database = database or JdbcSink.for_session(spark)
    return database.publish(
        "adjustments", tables.adjustments(read_staged_log(spark, data_dir))
    )


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all comments as headerless CSV, and read them back."""
    comments = tables.comments(read_staged_log(spark, data_dir))
    return csv.write_csv(comments, Warehouse.at(spark, output_dir).path("comments_csv"))


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the plays table in shared storage so that readers do not recompute it."""
    return storage.scratch_table(tables.game_events(read_staged_log(spark, data_dir)))


def filter_tag(spark: SparkSession, data_dir: str, tag: str = "play") -> DataFrame:
    """Return the staged records with the given tag."""
    return columns.filter_tag(read_staged_log(spark, data_dir), tag)


def filter_tags(
    spark: SparkSession, data_dir: str, tags: tuple[str, ...] = ROSTER_TAGS
) -> DataFrame:
    """Return the staged records with any of the given tags."""
    return columns.filter_tags(read_staged_log(spark, data_dir), tags)


def filter_contains(
    spark: SparkSession, data_dir: str, text: str = UMPIRE_CHANGE_MARK
) -> DataFrame:
    """Return the staged records whose second field contains ``text``."""
    return columns.filter_contains(read_staged_log(spark, data_dir), "col2", text)


def filter_not_contains(
    spark: SparkSession, data_dir: str, text: str = UMPIRE_CHANGE_MARK
) -> DataFrame:
    """Return the staged comments that do not contain ``text``."""
    return columns.filter_not_contains(
        columns.filter_tag(read_staged_log(spark, data_dir), "com"), "col2", text
    )


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staged log's keys and tag, and flag game header records."""
    log = read_staged_log(spark, data_dir)
    opens_game = F.col("event_type").eqNullSafe(HEADER_TAG)
    return columns.project(
        log, "game_id", "record_id", "event_type", opens_game=opens_game
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game attributes in long format, with descriptive column names."""
    info_df = columns.filter_tag(read_staged_log(spark, data_dir), "info").select(
        "record_id", "game_id", "col2", "col3"
    )
    return columns.rename_columns(info_df, {"col2": "info_key", "col3": "info_value"})


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged records."""
    return rows.count_rows(read_staged_log(spark, data_dir))


def count_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games in the extracted logs by their ``id`` lines, without staging them."""
    return rows.count_blocks(
        filter_log_files(read_table(spark, data_dir, "log_lines")),
        is_header(F.col("line")),
    )


def first_rows(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` records of the staged log."""
    return rows.first_rows(read_staged_log(spark, data_dir), count)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the player references from the plays, rosters and game data, keeping duplicates."""
    log = read_staged_log(spark, data_dir)
    player_dfs = [
        tables.game_events(log).select("game_id", "player_id"),
        tables.game_rosters(log).select("game_id", "player_id"),
        tables.game_data(log).select("game_id", "player_code"),
    ]
    return rows.union_all(player_dfs)


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign record ids to the non-blank lines of the extracted logs in source order."""
    return blocks.assign_record_ids(_read_log_lines(spark, data_dir))


def fill_block_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill ``game_id`` over the non-blank lines of the extracted logs; lines outside a game get null."""
    return blocks.fill_block_key(
        _read_log_lines(spark, data_dir), header_key(F.col("line")), "game_id"
    )


def tagged_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each staged record's adjustment map, if it has one, and explode it to one row per entry."""
    entries = maps.tagged_map(
        F.col("event_type"), [F.col("col2"), F.col("col3")], ADJUSTMENT_KINDS
    )
    return read_staged_log(spark, data_dir).select(
        "record_id", F.explode(entries).alias("map_key", "map_value")
    )


def map_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustments table with its map column serialized to JSON, as stored in a database or CSV file."""
    return columns.serialize_maps_to_json(
        tables.adjustments(read_staged_log(spark, data_dir))
    )


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_log_files(read_table(spark, data_dir, "log_lines")).filter(
        has_text(F.col("line"))
    )
