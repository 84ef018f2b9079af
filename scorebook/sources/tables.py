"""Batch and streaming readers for the Parquet input tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.layout import FIELDS, STAGED_LOG
from scorebook.storage import exists
from scorebook.versions import StoredTable

FILES_PER_BATCH_SETTING = "spark.scorebook.filesPerBatch"
FILES_PER_BATCH = 256

SCHEMAS = {
    "log_archives": "archive_id bigint, archive_name string, fetched_at timestamp, content binary",
    "log_files": "delivery_id bigint, source_file string, modified_at timestamp, content binary",
    "log_lines": "source_file string, line_no bigint, line string",
    "staged_records": "record_id bigint, game_id string, "
    + ", ".join(f"{name} string" for name in FIELDS),
    "feed_lines": "feed_id bigint, seq bigint, sent_at timestamp, received_at timestamp, line string",
    "players": (
        "player_id string, last_name string, first_name string, bats string, throws string, updated_at timestamp"
    ),
}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_staged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged log: untyped records, each with its ``game_id`` and a unique ``record_id``.

    ``data_dir`` either contains the ``staged_records`` input table or is a warehouse with a persisted staged log.
    """
    staged_log_path = f"{data_dir}/{STAGED_LOG}"
    if exists(spark, staged_log_path) and not exists(
        spark, f"{data_dir}/staged_records.parquet"
    ):
        return (
            StoredTable(spark, staged_log_path)
            .read()
            .select("record_id", "game_id", *FIELDS)
        )
    return read_table(spark, data_dir, "staged_records")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they arrive.

    Each micro-batch processes at most ``files_per_batch`` files, defaulting to the session config.
    """
    files_per_batch = files_per_batch or spark.conf.get(
        FILES_PER_BATCH_SETTING, str(FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source requires a directory or a glob; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
