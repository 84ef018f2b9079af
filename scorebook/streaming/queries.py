"""Entry points that run the streaming jobs on a folder of input tables.

Each job processes the available files in bounded micro-batches and returns the stored result. When
rerun with the same ``output_dir``, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.rows import union_with_label
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.tables import stream_table
from scorebook.streaming.deliveries import CurrentGameInfo, FileIngest
from scorebook.streaming.feed_health import FeedActivity, FeedGaps
from scorebook.streaming.feed_records import FeedRecords, Scoreboard


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming files to six typed tables, and return row and game counts per delivery and table."""
    job = FileIngest(Warehouse.at(spark, output_dir))
    job.start(stream_table(spark, data_dir, "log_files")).awaitTermination()
    keys_by_table = {
        name: table.select("delivery_id", "game_id")
        for name, table in job.publish().items()
    }
    return (
        union_with_label(keys_by_table, "table_name")
        .groupBy("delivery_id", "table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("game_id").alias("game_count"),
        )
    )


def stream_upsert_game_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert game info from new and corrected files, keeping one current row per game."""
    job = CurrentGameInfo(Warehouse.at(spark, output_dir))
    job.start(stream_table(spark, data_dir, "log_files")).awaitTermination()
    return job.table.publish()


def stream_label_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage live feed lines: deduplicate them, restore their order and label each record with its game."""
    job = FeedRecords(Warehouse.at(spark, output_dir))
    job.start(stream_table(spark, data_dir, "feed_lines")).awaitTermination()
    return job.table.publish()


def stream_scoreboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a scoreboard of all games, handling late, duplicate and out-of-order lines."""
    job = Scoreboard(Warehouse.at(spark, output_dir))
    job.start(stream_table(spark, data_dir, "feed_lines")).awaitTermination()
    return job.table.publish()


def stream_feed_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report hourly line counts and arrival latency for each feed."""
    job = FeedActivity(Warehouse.at(spark, output_dir))
    job.start(stream_table(spark, data_dir, "feed_lines")).awaitTermination()
    return job.hours()


def stream_feed_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each feed's missing sequence ranges, so that the lines can be requested again."""
    job = FeedGaps(Warehouse.at(spark, output_dir))
    job.start(stream_table(spark, data_dir, "feed_lines")).awaitTermination()
    return job.table.publish()
