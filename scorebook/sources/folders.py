"""Read raw archives and log files from storage into the schemas of the input tables."""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.text import decode_utf8
from scorebook.layout import LOG_FOLDERS
from scorebook.operators.ordered import OrderedGroups, sum_before
from scorebook.sources.tables import read_table
from scorebook.storage import checkpoint, list_names, glob_files, qualify_path

_SCHEME_AND_HOST = r"\A[^/]*:(//[^/]*)?"

# Metadata files created by Hadoop and desktop file managers.
_SIDECARS = re.compile(r"_SUCCESS|\..+\.crc|\.DS_Store")


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a ZIP file, or all ZIP files under a directory, in the ``log_archives`` schema. Ids are path hashes."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[zZ][iI][pP]"
    )
    return reader.load(path).select(
        F.xxhash64("path").alias("archive_id"),
        F.substring_index("path", "/", -1).alias("archive_name"),
        F.col("modificationTime").alias("fetched_at"),
        "content",
    )


def read_file_tree(
    spark: SparkSession, root: str, name_pattern: str = "*"
) -> DataFrame:
    """Read the logs under ``root`` as whole files in the ``log_files`` schema. Ids are path hashes.

    Each file must fit in a single row; :func:`read_line_tree` handles files of any size.
    """
    files_df = _load_log_folders(
        spark, spark.read.format("binaryFile"), root, name_pattern
    )
    files_df = files_df.select(
        _relative_file_path(spark, root), "modificationTime", "content"
    ).toDF("source_file", "modified_at", "content")
    if (hidden_df := _read_hidden_logs(spark, root, name_pattern)) is not None:
        files_df = files_df.union(hidden_df)
    return files_df.select(F.xxhash64("source_file").alias("delivery_id"), "*")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``log_files`` table in ``data_dir``, falling back to the raw log files under it."""
    if "log_files.parquet" in list_names(spark, data_dir):
        return read_table(spark, data_dir, "log_files")
    return read_file_tree(spark, data_dir)


def read_line_tree(
    spark: SparkSession, root: str, name_pattern: str = "*"
) -> DataFrame:
    """Read the logs under ``root`` as input splits, returning rows in the ``log_lines`` schema.

    Text scans do not expose line numbers, so lines are numbered within each split and offset by the
    line counts of the file's preceding splits. The result is independent of the split size.
    """
    split_key = ["source_file", "split_start"]
    lines_df = checkpoint(
        _load_log_folders(spark, spark.read.format("text"), root, name_pattern).select(
            _relative_file_path(spark, root).alias("source_file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("scan_order"),
            F.make_valid_utf8("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("size"), F.min("scan_order").alias("first_scanned")
    )
    splits_df = checkpoint(splits_df)
    file_groups = OrderedGroups.measure(splits_df, ["source_file"], "split_start")
    splits_df = file_groups.running(splits_df, lines_before=sum_before(F.col("size")))
    line_no = F.col("lines_before") + F.col("scan_order") - F.col("first_scanned")
    numbered_df = lines_df.join(splits_df, split_key).select(
        "source_file", line_no.alias("line_no"), "line"
    )
    if (hidden_df := _read_hidden_logs(spark, root, name_pattern)) is None:
        return numbered_df
    return numbered_df.union(
        hidden_df.select(
            "source_file",
            F.posexplode(F.split(decode_utf8(F.col("content")), r"\r\n?|\n")),
        )
    )


def _read_hidden_logs(
    spark: SparkSession, root: str, name_pattern: str
) -> DataFrame | None:
    """Read logs whose names start with ``_`` or ``.``. Spark skips them, so tasks read each in full with PyArrow."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", uri), safe="/:@")
            )
            modified_at = pa.array(
                [filesystem.get_file_info(path).mtime], pa.timestamp("us", "UTC")
            )
            with filesystem.open_input_stream(path, compression=None) as stream:
                name = "/".join(uri.split("/")[-2:])
                yield pa.record_batch(
                    {
                        "source_file": [name],
                        "modified_at": modified_at,
                        "content": [stream.read()],
                    }
                )

    def is_matching_log(name: str) -> bool:
        return fnmatchcase(name, name_pattern) and not _SIDECARS.fullmatch(name)

    hidden_paths = glob_files(spark, f"{root}/{{{','.join(LOG_FOLDERS)}}}/[._]*")
    if not (
        paths := [
            (path,) for path in hidden_paths if is_matching_log(path.rpartition("/")[2])
        ]
    ):
        return None
    schema = "source_file string, modified_at timestamp, content binary"
    return spark.createDataFrame(paths, "path string").mapInArrow(read_files, schema)


def _load_log_folders(
    spark: SparkSession, reader: DataFrameReader, root: str, name_pattern: str
) -> DataFrame:
    folders = [
        f"{root}/{name}" for name in list_names(spark, root) if name in LOG_FOLDERS
    ]
    if not folders:
        raise FileNotFoundError(
            f"{root} holds none of the log folders {', '.join(LOG_FOLDERS)}"
        )
    return reader.options(recursiveFileLookup=True, pathGlobFilter=name_pattern).load(
        folders
    )


def _relative_file_path(spark: SparkSession, root: str) -> Column:
    prefix = re.sub(_SCHEME_AND_HOST, "", qualify_path(spark, root)).rstrip("/") + "/"
    encoded_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    # Escape plus signs so that URL decoding does not convert them to spaces.
    return F.substr(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))),
        F.lit(len(prefix) + 1),
    )
