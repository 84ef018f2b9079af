"""Skew-tolerant joins and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.storage import scratch_table

MAX_BROADCAST_BYTES = 32 << 20


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per join key, tolerating key skew in ``df``.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides
    come directly from a shuffle. A table just aggregated by the join key does not, which leaves
    the hot key in a single task; rebalancing it first re-enables skew handling. Grouping the
    result by the same key also disables skew handling, so aggregate before the lookup instead.
    """
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``max_bytes``; otherwise return ``df`` unchanged.

    AQE would also choose a broadcast join, but only after shuffling the other side. Estimating
    the size costs an extra scan, so ``df`` should be materialised or cheap to compute.
    """
    return F.broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def materialize_lookup_table(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise an expensive lookup table for reuse across joins, adding a broadcast hint if it is small."""
    return broadcast_if_small(scratch_table(df), max_bytes)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
