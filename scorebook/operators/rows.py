"""Operators that union, count and sample rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLING_BUCKETS = 1 << 32


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, in the order given, keeping duplicates."""
    if not dfs:
        raise ValueError("union_all needs at least one frame")
    return reduce(DataFrame.union, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, adding a leading column with the name of each row's source."""
    return union_all(
        [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame, so that several counts can run as one query."""
    return df.agg(F.count("*").alias("total"))


def count_blocks(records: DataFrame, is_header: Column) -> DataFrame:
    """Count block header records. Blocks that share a key are counted separately."""
    return count_rows(records.filter(is_header))


def first_rows(df: DataFrame, count: int, order_col: str = "record_id") -> DataFrame:
    """Return the first ``count`` rows, sorted by ``order_col`` so that the result is deterministic."""
    return df.orderBy(order_col).limit(count)


def sample_groups(
    df: DataFrame, key_col: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction of the keys and return all their rows.

    Whether a key is sampled depends only on its hash, so the sample needs no shuffle and is stable
    when other keys are added or removed.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(_SAMPLING_BUCKETS))
    return df.filter(hash_bucket < int(fraction * _SAMPLING_BUCKETS))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a rollup produces a grand total even for empty input."""
    null_row = df.sparkSession.range(0, 1, 1, 1).selectExpr(*["NULL"] * len(df.columns))
    return df.union(null_row)


def repartition_if_few_splits(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition the large rows of ``df`` across all cores if ``source_df`` has fewer input splits than cores."""
    cores = source_df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if source_df.rdd.getNumPartitions() < cores else df
