"""Entry points that run the data quality audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.concurrency import run_concurrently
from scorebook.plans.staging import StagingResult, stage_lines, write_staged_log
from scorebook.quality import duplicates, games, losses
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.tables import read_staged_log, read_table
from scorebook.storage import scratch_table


def file_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extracted file before it is loaded."""
    return losses.file_quality_profile(read_table(spark, data_dir, "log_lines"))


def record_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per tag, the staged records that are unrouted or routed to two tables."""
    return losses.record_routing_audit(read_staged_log(spark, data_dir))


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that become null when cast for the typed tables."""
    return losses.cast_failure_audit(read_staged_log(spark, data_dir))


def info_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the game info keys that were logged with conflicting values."""
    return losses.info_conflicts(read_staged_log(spark, data_dir))


def game_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the completeness of each game's log."""
    return games.game_completeness(read_staged_log(spark, data_dir))


def batters_not_in_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batters who were not in their team's lineup when they batted."""
    return games.batters_not_in_lineup(read_staged_log(spark, data_dir))


def pitch_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plate appearances whose count does not match their pitch sequence."""
    return games.pitch_count_mismatches(read_staged_log(spark, data_dir))


def dedupe_game_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the first block of each game, quarantine its duplicates, and return a report of all blocks."""
    warehouse = Warehouse.at(spark, output_dir)
    staging = stage_lines(read_table(spark, data_dir, "log_lines"))
    deduped_df, duplicates_df, report_df = duplicates.dedupe_game_blocks(
        scratch_table(staging.records)
    )
    writes = [
        lambda: write_staged_log(StagingResult(deduped_df, staging.orphans), warehouse),
        lambda: warehouse.write("quarantine_repeated_blocks", duplicates_df),
    ]
    run_concurrently(spark, writes)
    return report_df


def near_duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of games that are likely duplicates with different ids."""
    return duplicates.find_near_duplicate_games(read_staged_log(spark, data_dir))


def duplicate_game_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate games and select a canonical id for each group."""
    return duplicates.group_duplicate_games(read_staged_log(spark, data_dir))
