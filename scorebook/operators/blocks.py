"""Operators for block-structured logs, where a header row's key applies to all rows up to the next header.

The ``header`` expression must be null on non-header rows and evaluate to the key on header rows.
A header without a key must evaluate to the empty string, so that it ends the previous block
instead of inheriting that block's key.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.joins import broadcast_if_small
from scorebook.operators.numbering import with_offsets
from scorebook.operators.ordered import OrderedGroups, last_non_null, segment_bits
from scorebook.storage import checkpoint

# Push a source filter down to the scan if at most this many segments contain orphans. Otherwise, scan all sources.
MAX_NAMED_SEGMENTS = 1000


class PositionColumns(NamedTuple):
    """Names of the columns that identify a row's source and its unique position within that source."""

    source: str = "source_file"
    position: str = "line_no"


def orphan_reason(block_key: Column) -> Column:
    """Return the reason code for an orphan row, or null if the row belongs to a block."""
    return F.when(block_key.isNull(), "no_header").when(block_key == "", "empty_id")


def fill_block_key(
    rows: DataFrame,
    header: Column,
    output_col: str,
    position_cols: PositionColumns = PositionColumns(),
) -> DataFrame:
    """Forward-fill header keys within each source into ``output_col``; null for orphan rows."""
    labelled = (
        BlockIndex(rows, header, position_cols, numbered=False)
        .labelled()
        .drop("record_id")
    )
    return labelled.withColumn(
        "block_key", F.expr("nullif(block_key, '')")
    ).withColumnRenamed("block_key", output_col)


def assign_record_ids(
    rows: DataFrame, position_cols: PositionColumns = PositionColumns()
) -> DataFrame:
    """Add a zero-based sequential ``record_id``, ordered by source and position."""
    return (
        BlockIndex(rows, F.lit(None).cast("string"), position_cols)
        .labelled()
        .drop("block_key")
    )


class BlockIndex:
    """Assigns block keys and record IDs in a single shuffle, regardless of source size.

    Building the index scans the input once and stores one row per segment of each source: the ID
    of the segment's first record and the key inherited from preceding segments.
    Pass ``numbered=False`` to skip ID assignment and leave the IDs null.
    """

    def __init__(
        self,
        rows: DataFrame,
        header: Column,
        position_cols: PositionColumns = PositionColumns(),
        numbered: bool = True,
    ):
        segment = F.shiftright(position_cols.position, segment_bits(rows.sparkSession))
        self._source, self._position = position_cols
        self._segment_key = [position_cols.source, "_segment"]
        self._rows = rows.withColumns({"_segment": segment, "_header": header})

        # Grouping by header first lets the full scan use a hash aggregate, avoiding a sort.
        headers = self._rows.groupBy(*self._segment_key, "_header").agg(
            F.count("*").alias("_rows"),
            F.min(position_cols.position).alias("_first"),
            F.max(position_cols.position).alias("_last"),
        )
        segments = headers.groupBy(*self._segment_key).agg(
            F.expr("sum(_rows) AS _rows"),
            F.expr("min_by(_header IS NOT NULL, _first) AS _opens_block"),
            F.expr("bool_or(_header = '') AS _has_empty_key"),
            F.expr("max_by(_header, if(_header IS NULL, NULL, _last)) AS _last_key"),
        )
        if numbered:
            segments = with_offsets(
                segments, self._segment_key, "_first_id", size="_rows"
            )
        else:
            segments = checkpoint(
                segments.withColumn("_first_id", F.lit(None).cast("long"))
            )
        sources = OrderedGroups.measure(segments, [position_cols.source], "_segment")
        self._segments = checkpoint(
            sources.running(segments, _inherited=last_non_null(F.col("_last_key")))
        )

    def labelled(self) -> DataFrame:
        """Return all rows with ``block_key`` (see :func:`orphan_reason`) and ``record_id``."""
        return self._label(self._rows)

    def orphans(self) -> DataFrame:
        """Return the rows outside any block, with a ``reason``.

        Only segments that the index flags as containing orphans are sorted. A log with no orphans is not rescanned.
        """
        starts_with_orphan = (
            ~F.col("_opens_block") & orphan_reason(F.col("_inherited")).isNotNull()
        )
        orphan_segments = self._segments.filter(
            starts_with_orphan | F.col("_has_empty_key")
        ).select(*self._segment_key)
        rows = self._label(self._rows_in(orphan_segments)).withColumn(
            "reason", orphan_reason(F.col("block_key"))
        )
        return rows.filter("reason IS NOT NULL").drop("block_key", "record_id")

    def _rows_in(self, segments: DataFrame) -> DataFrame:
        """Filter rows to ``segments``. Unlike a join alone, a pushed-down source filter lets the scan skip pages."""
        segment_keys = segments.take(MAX_NAMED_SEGMENTS + 1)
        if len(segment_keys) > MAX_NAMED_SEGMENTS:
            return self._rows.join(
                broadcast_if_small(segments), self._segment_key, "left_semi"
            )
        source_filter = F.col(self._source).isin(
            list({segment[self._source] for segment in segment_keys})
        )
        return self._rows.filter(source_filter).join(
            F.broadcast(segments), self._segment_key, "left_semi"
        )

    def _label(self, rows: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(*self._segment_key)
            .orderBy(self._position)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        window_cols = {
            "_header": F.last("_header", ignorenulls=True).over(window),
            "_rank": F.row_number().over(window),
        }
        label_cols = {
            "block_key": F.coalesce("_header", "_inherited"),
            "record_id": F.expr("_first_id + _rank - 1"),
        }
        index = self._segments.select(*self._segment_key, "_first_id", "_inherited")
        # Join after the window to reuse its shuffle and sort.
        labelled = (
            rows.withColumns(window_cols)
            .join(index, self._segment_key)
            .withColumns(label_cols)
        )
        return labelled.drop("_segment", "_header", "_rank", "_first_id", "_inherited")
