"""Parse log lines into records with seven string fields."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import get_csv_field, split_csv_line, has_text
from scorebook.layout import FIELDS, HEADER_TAG, LOG_FOLDERS


def in_log_folder(path: Column) -> Column:
    """Check whether a relative path refers to a file directly inside one of the log directories.

    Uses prefix filters, which can be pushed down to a Parquet scan to skip non-matching pages.
    """
    has_log_prefix = reduce(
        or_, (path.startswith(f"{folder}/") for folder in LOG_FOLDERS)
    )
    return (
        has_log_prefix & (F.substring_index(path, "/", 2) == path) & ~path.endswith("/")
    )


def filter_log_files(df: DataFrame) -> DataFrame:
    """Filter files or lines to those whose ``source_file`` is a log file."""
    return df.filter(in_log_folder(F.col("source_file")))


def has_tag(line: Column, tag: str) -> Column:
    """Check whether a line's first field, quoted or not, equals ``tag``, without splitting the line."""
    return (
        line.startswith(f"{tag},")
        | line.startswith(f'"{tag}",')
        | line.isin(tag, f'"{tag}"', f'"{tag}')
    )


def is_header(line: Column) -> Column:
    """Check whether a line is the header of a game block."""
    return has_tag(line, HEADER_TAG)


def header_key(line: Column) -> Column:
    """Extract the game id from a header line: an empty string if it is missing, and null for non-header lines."""
    return F.when(
        is_header(line), F.coalesce(get_csv_field(split_csv_line(line), 1), F.lit(""))
    )


def split_fields(
    lines_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the ``line`` column with one string column per field.

    Empty and missing fields become null, and extra fields are dropped. To parse a different CSV
    dialect, pass Spark's CSV options, such as ``{"escape": '"'}`` for doubled quotes.
    """
    other_cols = [name for name in lines_df.columns if name != "line"]
    if csv_options:
        record = F.from_csv(
            "line", ", ".join(f"{name} string" for name in fields), dict(csv_options)
        )
        return lines_df.withColumn("_record", record).select(*other_cols, "_record.*")
    field_cols = (
        get_csv_field(F.col("_fields"), index).alias(name)
        for index, name in enumerate(fields)
    )
    return lines_df.withColumn("_fields", split_csv_line(F.col("line"))).select(
        *other_cols, *field_cols
    )


def read_records(
    lines_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each non-blank line into a record, preserving its source location columns."""
    return split_fields(lines_df.filter(has_text(F.col("line"))), fields, csv_options)
