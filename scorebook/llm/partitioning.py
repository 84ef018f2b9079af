"""Partitioning and sampling utilities that keep task and sample sizes bounded."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup, materialize_lookup_table
from scorebook.operators.numbering import with_offsets

TILE_KEYS = ("low_block", "high_block")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(
    df: DataFrame, key: Column | str, size: int, row_count: int
) -> DataFrame:
    """Deterministically sample at most ``size`` of ``row_count`` rows by hashing their unique ``key``."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(row_count, 1)))
    return df.filter(hash_bucket < 2 * size + 32).orderBy(hash_bucket, key).limit(size)


def with_group_offsets(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add ``output_col``: the sum of ``size`` over preceding rows in the group, or their count if ``size`` is None.

    Unlike a window function, this distributes a large group across many tasks. ``order_cols`` must
    uniquely identify rows within a group. Each row with a null ``group_col`` is treated as its own group.
    """
    global_offsets = with_offsets(df, [group_col, *order_cols], output_col, size)
    group_starts = global_offsets.groupBy(group_col).agg(
        F.min(output_col).alias("_origin")
    )
    relative_offset = F.col(output_col) - F.coalesce("_origin", output_col)
    return (
        lookup(global_offsets, group_starts, group_col)
        .withColumn(output_col, relative_offset)
        .drop("_origin")
    )


def replicate_to_tiles(
    df: DataFrame, group_col: str, id_col: str, block_rows: int
) -> DataFrame:
    """Replicate rows into tiles so that pairwise comparisons within any group run in tasks of bounded size.

    Each group is hash-partitioned into blocks of about ``block_rows`` rows, and each row is replicated to
    every tile (``low_block``, ``high_block``) that includes its ``block``. Most groups fit in one tile.
    """
    block_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        df.join(
            materialize_lookup_table(block_counts.filter("blocks > 1")),
            group_col,
            "left",
        )
        .withColumn("block", F.pmod(F.xxhash64(id_col), num_blocks).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
    )


class SpanningForest:
    """Union-find structure that tracks connectivity within a task, storing one root per node regardless of edge count."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of ``left[i]`` and ``right[i]`` for each index ``i``."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents
