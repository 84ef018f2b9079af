"""Entry points for the load jobs, each of which reads from a directory of input tables.

Jobs that write tables overwrite them under ``output_dir``, or in the session's default warehouse
if it is omitted. Their results are read back from the written tables.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.maps import map_to_json
from scorebook.layout import FIELDS, HEADER_TAG
from scorebook.operators.columns import column, project, rename_columns
from scorebook.operators.rows import (
    count_blocks,
    count_rows,
    first_rows,
    sample_groups,
    union_with_label,
)
from scorebook.plans import publish, seasons, staging, tables
from scorebook.plans.corrections import Corrections
from scorebook.plans.ejections import ejections
from scorebook.plans.incremental import IncrementalPlays
from scorebook.plans.publish import TableSet
from scorebook.plans.rehearsal import failing_write
from scorebook.sinks.csv import write_csv
from scorebook.sinks.jdbc import JdbcSink
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources import lines
from scorebook.sources.folders import read_deliveries
from scorebook.sources.tables import read_staged_log, read_table
from scorebook.storage import checkpoint, materialize, scratch_scope

# Info keys present in nearly every game. The stored table also has a column for each less common key.
COMMON_INFO_KEYS = sorted(
    [
        *tables.TYPED_INFO_KEYS,
        "daynight",
        "hometeam",
        "site",
        "umphome",
        "usedh",
        "visteam",
    ]
)

ROW_COUNT_COLUMNS = {
    "game_events": "event_rows",
    "game_info": "info_rows",
    "game_data": "data_rows",
    "game_rosters": "roster_rows",
    "umpire_change_events": "umpire_change_rows",
    "comments": "comment_rows",
    "adjustments": "adjustment_rows",
}


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the non-blank lines of all files into seven string fields."""
    return lines.read_records(read_table(spark, data_dir, "log_lines"))


def stage_log_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the extracted lines as ``events_initial``, and quarantine the records that have no game."""
    with scratch_scope(spark):
        staged = staging.stage_lines(read_table(spark, data_dir, "log_lines"))
        return staging.write_staged_log(staged, Warehouse.at(spark, output_dir), strict)


def stage_log_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage each log's current version as ``events_initial``, from the delivered files or a directory tree."""
    with scratch_scope(spark):
        staged = staging.stage_current_files(read_deliveries(spark, data_dir))
        return staging.write_staged_log(staged, Warehouse.at(spark, output_dir), strict)


def events_initial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the logs in the downloaded archives. Unlike a full refresh, this retains the staged log."""
    warehouse = Warehouse.at(spark, output_dir)
    with scratch_scope(spark):
        staged = staging.stage_archives(
            read_table(spark, data_dir, "log_archives"), warehouse
        )
        return staging.write_staged_log(staged, warehouse, strict)


def check_orphans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine the lines that belong to no game, or fail on the first one if ``strict`` is set."""
    orphans = staging.stage_lines(
        read_table(spark, data_dir, "log_lines"), numbered=False
    ).orphans
    if strict:
        staging.require_no_orphans(orphans)
    return Warehouse.at(spark, output_dir).write(staging.ORPHAN_QUARANTINE, orphans)


def explore_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, games and orphans in the extracted lines, and the rows that each table would contain."""
    labelled = staging.label_lines(read_table(spark, data_dir, "log_lines"))
    with materialize(staging.cluster_by_tag(labelled)) as records:
        log = records.filter("game_id IS NOT NULL")
        counts = {
            "records": count_rows(records),
            "games": count_blocks(records, F.col("event_type") == HEADER_TAG),
            "orphans": count_rows(records.filter("game_id IS NULL")),
            **{
                name: count_rows(builder(log))
                for name, builder in TableSet.standard().items()
            },
        }
        return checkpoint(union_with_label(counts, "measure"))


def game_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table of plays."""
    return _publish_single_table(spark, data_dir, output_dir, "game_events")


def game_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the game metadata table with a column for every info key, and return the common columns."""
    info = _publish_single_table(spark, data_dir, output_dir, "game_info")
    missing_columns = {
        key: F.lit(None).cast("string")
        for key in set(COMMON_INFO_KEYS).difference(info.columns)
    }
    return project(info, "game_id", *COMMON_INFO_KEYS, **missing_columns)


def game_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table of per-player metrics, such as earned runs."""
    return _publish_single_table(spark, data_dir, output_dir, "game_data")


def game_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table of starting players and substitutes."""
    return _publish_single_table(spark, data_dir, output_dir, "game_rosters")


def umpire_change_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table of umpire changes."""
    return _publish_single_table(spark, data_dir, output_dir, "umpire_change_events")


def comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table of scorers' comments."""
    return _publish_single_table(spark, data_dir, output_dir, "comments")


def adjustments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table of adjustments, and return it exploded to one row per map entry."""
    entries = F.explode("adjustment_events_map").alias("map_key", "map_value")
    return _publish_single_table(spark, data_dir, output_dir, "adjustments").select(
        "record_id", "game_id", "event_type", entries
    )


def adjustments_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each adjustment's map to JSON, for sinks that do not support map columns."""
    df = tables.adjustments(read_staged_log(spark, data_dir))
    json_column = map_to_json(column("adjustment_events_map"))
    return project(
        df, "record_id", "game_id", "event_type", adjustment_json=json_column
    )


def publish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all seven tables from the staged log, and return per-game row counts from their views."""
    views = publish.publish_tables(
        read_staged_log(spark, data_dir), Warehouse.at(spark, output_dir)
    )
    return rename_columns(publish.count_rows_per_game(views), ROW_COUNT_COLUMNS)


def publish_custom_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register ``ejections`` as a custom table alongside the built-in ones, and publish it."""
    table_set = TableSet.standard()
    table_set.register(ejections)
    return _publish_single_table(spark, data_dir, output_dir, "ejections", table_set)


def game_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's date, season, teams and site."""
    return seasons.game_calendar(read_staged_log(spark, data_dir))


def publish_plays_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish plays with their dates and teams, partitioned by season, then overwrite only the latest season."""
    log = read_staged_log(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    calendar = checkpoint(seasons.game_calendar(log).drop("input_time"))
    plays = seasons.plays_with_seasons(log, calendar)
    seasons.publish_all_seasons(plays, warehouse)
    return seasons.replace_season(
        plays, warehouse, calendar.agg(F.max("season")).first()[0]
    )


def merge_corrected_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered games into the staged log, write the result, and report each game's merge outcome."""
    with scratch_scope(spark) as retain:
        corrections = Corrections(
            read_staged_log(spark, data_dir), read_table(spark, data_dir, "log_files")
        )
        return retain(
            corrections.merge_report(corrections.merge(Warehouse.at(spark, output_dir)))
        )


def diff_reissued_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that the delivered corrections add to or remove from games that are already staged."""
    return Corrections(
        read_staged_log(spark, data_dir), read_table(spark, data_dir, "log_files")
    ).differences()


def refresh_changed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the files modified before a cutoff, then run an incremental refresh and report its changes per file."""
    deliveries = read_table(spark, data_dir, "log_files")
    store = IncrementalPlays(Warehouse.at(spark, output_dir))
    store.refresh(deliveries.filter(F.col("modified_at") < first_load_before))
    changes = store.refresh(deliveries)
    counts_per_file = (
        store.plays.publish()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("play_rows"),
            F.count_distinct("game_id").alias("game_count"),
        )
    )
    return changes.join(counts_per_file, "source_file", "left").fillna(
        0, ["play_rows", "game_count"]
    )


def load_database(
    spark: SparkSession,
    data_dir: str,
    database: JdbcSink | None = None,
    table: str = "game_data",
) -> DataFrame:
    """Load player metrics into a database table, overwrite it with a second load, and read it back."""
    database = database or JdbcSink.for_session(spark)
    metrics = tables.game_data(read_staged_log(spark, data_dir))
    database.publish(table, metrics)
    return database.publish(table, metrics)


def export_csv_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 1000
) -> DataFrame:
    """Export the first ``size`` staged records as headerless CSV for other tools, and read them back."""
    sample = first_rows(read_staged_log(spark, data_dir), size).select(
        *FIELDS, "game_id", "record_id"
    )
    return write_csv(sample, Warehouse.at(spark, output_dir).path("log_sample"))


def sample_whole_games(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return a deterministic sample of whole games, which is itself a valid staged log."""
    return sample_groups(read_staged_log(spark, data_dir), "game_id", fraction)


def _publish_single_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    table_set: TableSet | None = None,
) -> DataFrame:
    selected = (table_set or TableSet.standard()).only(name)
    return publish.publish_tables(
        read_staged_log(spark, data_dir), Warehouse.at(spark, output_dir), selected
    )[name]
