"""Audits for silent data loss between the raw files and the typed tables."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scorebook.functions.casts import lenient_cast
from scorebook.functions.text import split_csv_line, has_text
from scorebook.layout import ALWAYS_PUBLISHED_TAGS, FIELDS, HEADER_TAG, KNOWN_TAGS
from scorebook.operators.columns import filter_tag, parse_column_types
from scorebook.operators.rows import union_with_label
from scorebook.plans import tables
from scorebook.sources.lines import in_log_folder


def file_quality_profile(lines: DataFrame) -> DataFrame:
    """Profile every extracted file to detect skipped files, non-log files and records that would be truncated."""
    line = F.col("line")
    fields = F.col("fields")
    is_record = F.col("is_record")
    parsed = lines.withColumns(
        {"fields": split_csv_line(line), "is_record": has_text(line)}
    )
    tag = F.get(fields, 0)
    overflow_text = F.array_join(F.slice(fields, len(FIELDS) + 1, F.size(fields)), "")
    profile = parsed.groupBy("source_file").agg(
        F.count("*").alias("line_count"),
        F.count_if(~is_record).alias("blank_lines"),
        F.count_if(tag == HEADER_TAG).alias("id_records"),
        F.count_if(is_record & ~tag.isin(*KNOWN_TAGS)).alias("other_tags"),
        F.count_if((F.size(fields) > len(FIELDS)) & (overflow_text != "")).alias(
            "wide_records"
        ),
        F.max(F.length(line)).alias("longest_line"),
    )
    return profile.select(
        "source_file",
        in_log_folder(F.col("source_file")).alias("is_loaded"),
        *profile.columns[1:],
    )


def record_routing_audit(log: DataFrame) -> DataFrame:
    """Reconcile the staged log with the seven tables: per tag, count the records routed to one table, two or none."""
    is_routed_by_tag = (
        F.col("event_type").isin(*ALWAYS_PUBLISHED_TAGS).eqNullSafe(True)
        | tables.is_comment()
    )
    is_umpire_change = tables.is_umpire_change()
    return log.groupBy("event_type").agg(
        F.count("*").alias("records"),
        F.count_distinct("game_id").alias("games"),
        F.count_if(is_routed_by_tag).alias("by_tag"),
        F.count_if(is_umpire_change).alias("umpire_changes"),
        F.count_if(is_routed_by_tag & is_umpire_change).alias("doubled"),
        F.count_if(~is_routed_by_tag & ~is_umpire_change).alias("dropped"),
    )


def cast_failure_audit(log: DataFrame) -> DataFrame:
    """List the raw values that become null when cast, per table and column.

    Values are aggregated first, so each distinct value is cast only once.
    """
    raw_tables = {
        "game_events": tables.game_events(log, typed=False),
        "game_data": tables.game_data(log, keep=["record_id"], typed=False),
        "game_rosters": tables.game_rosters(log, typed=False),
        "umpire_change_events": tables.umpire_change_events(log, typed=False),
    }
    types_by_table = {
        name: parse_column_types(cols_by_type)
        for name, cols_by_type in tables.COLUMN_TYPES.items()
    }
    unpivoted = {
        name: table.unpivot(
            "record_id", list(types_by_table[name]), "column_name", "raw_value"
        )
        for name, table in raw_tables.items()
    }
    value_counts = (
        union_with_label(
            {**unpivoted, "game_info": _select_game_info_records(log)}, "table_name"
        )
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            F.count("raw_value").alias("failures"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    return value_counts.filter(
        F.when(F.col("failures") > 0, _is_cast_failure(types_by_table))
    )


def info_conflicts(log: DataFrame) -> DataFrame:
    """List the info keys with conflicting values within a game; ``game_info`` keeps only the first value."""
    info = filter_tag(log, "info").filter("col3 IS NOT NULL")
    value_counts = info.groupBy("game_id", F.col("col2").alias("info_key"), "col3").agg(
        F.count("*").alias("records"),
        F.min("record_id").alias("first_id"),
        F.max("record_id").alias("last_id"),
    )
    key_stats = value_counts.groupBy("game_id", "info_key").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("distinct_values"),
        F.min_by("col3", "first_id").alias("kept_value"),
        F.max_by("col3", "last_id").alias("last_value"),
    )
    return key_stats.filter("distinct_values > 1")


def _is_cast_failure(types_by_table: Mapping[str, Mapping[str, DataType]]) -> Column:
    """Check whether ``raw_value`` fails to cast to the type of its ``table_name`` and ``column_name``."""
    cols_by_type = defaultdict(list)
    for table, column_types in types_by_table.items():
        for name, dtype in column_types.items():
            cols_by_type[dtype].append(f"{table}.{name}")
    full_name = F.concat_ws(".", "table_name", "column_name")
    raw = F.col("raw_value")
    return F.coalesce(
        *(
            F.when(full_name.isin(cols_by_type[t]), lenient_cast(raw, t).isNull())
            for t in cols_by_type
        )
    )


def _select_game_info_records(log: DataFrame) -> DataFrame:
    """Return the record id and raw value that ``game_info`` selects for each game and typed key."""
    info = filter_tag(log, "info").filter(
        F.col("col2").isin(*tables.TYPED_INFO_KEYS) & F.col("col3").isNotNull()
    )
    first_records = info.groupBy("game_id", "col2").agg(
        F.min(F.struct("record_id", "col3")).alias("first")
    )
    return first_records.select("first.record_id", "col2", "first.col3")
