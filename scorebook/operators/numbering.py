"""Assign global row numbers and offsets without a single-partition window."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.storage import checkpoint


def with_offsets(
    df: DataFrame, order_by: Sequence[str], output_col: str, size: str | None = None
) -> DataFrame:
    """Add ``output_col``: the sum of ``size`` over all preceding rows, or their count if ``size`` is omitted.

    ``order_by`` must uniquely identify each row. Rows are range-partitioned and checkpointed; only
    one total per partition is collected to the driver. Offsets do not depend on partition boundaries.
    """
    weight = (F.col(size) if size else F.lit(1)).cast("long")
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), "_range"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + F.sum(weight).over(window) - weight
    ).drop("_range")
