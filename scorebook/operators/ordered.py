"""Running aggregates over ordered groups of any size.

Most log queries need the last value before a row or a running count. A window function computes
these, but sends each group to a single task, which causes skew when one game, file or feed
holds a large share of all rows. :class:`OrderedGroups` therefore estimates group sizes first.
If all groups are small, it uses a plain window. Otherwise it

1. splits every group into segments of consecutive positions,
2. reduces each segment to one summary row, with map-side aggregation,
3. aggregates the summaries (splitting recursively if needed) to get each segment's initial state, and
4. prepends that state to the segment as a seed row, and applies the window per segment.

Positions are unique within a group, so a segment's width bounds its row count. Both strategies
give the same result; the estimate only decides which is cheaper.

Each task sorts all the groups or segments in its partition, once per requested sort order. The
partition count therefore scales with the row count, not the session's shuffle partitions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.storage import scratch_table

SEGMENT_BITS_SETTING = "spark.scorebook.segmentBits"
DEFAULT_SEGMENT_BITS = 14

ROWS_PER_TASK_SETTING = "spark.scorebook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Summary rows are few, so their segments are this many bits wider than those of input rows.
_EXTRA_SUMMARY_BITS = 6

# Expected number of sampled rows for a group that fills one segment.
_SAMPLES_PER_SEGMENT = 128

# Maximum number of skewed groups to isolate by key. If there are more, all groups are split.
_MAX_ISOLATED_GROUPS = 200


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a running aggregate over an ordered group. Null values are ignored."""

    combine: Literal["nearest", "sum", "max", "group_min"]
    value: Column
    backward: bool
    inclusive: bool


def last_non_null(value: Column, inclusive: bool = False) -> RunningAggregate:
    """The nearest non-null value before the row. Wrap the value in a struct to include nulls."""
    return RunningAggregate("nearest", value, backward=False, inclusive=inclusive)


def next_non_null(value: Column, inclusive: bool = False) -> RunningAggregate:
    """The nearest non-null value after the row."""
    return RunningAggregate("nearest", value, backward=True, inclusive=inclusive)


def sum_before(value: Column, inclusive: bool = False) -> RunningAggregate:
    """The sum of an integer or boolean column over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        "sum", value.cast("long"), backward=False, inclusive=inclusive
    )


def sum_after(value: Column, inclusive: bool = False) -> RunningAggregate:
    """The sum of an integer or boolean column over the following rows, or 0 if there are none."""
    return RunningAggregate(
        "sum", value.cast("long"), backward=True, inclusive=inclusive
    )


def max_before(value: Column, inclusive: bool = False) -> RunningAggregate:
    """The maximum value over the preceding rows."""
    return RunningAggregate("max", value, backward=False, inclusive=inclusive)


def group_min(value: Column) -> RunningAggregate:
    """The minimum value over the entire group."""
    return RunningAggregate("group_min", value, backward=False, inclusive=True)


def segment_bits(spark: SparkSession) -> int:
    """Return n such that a segment spans 2**n positions."""
    bits = int(spark.conf.get(SEGMENT_BITS_SETTING, str(DEFAULT_SEGMENT_BITS)))
    if not 1 <= bits <= 30:
        raise ValueError(
            f"{SEGMENT_BITS_SETTING} must lie between 1 and 30, not {bits}"
        )
    return bits


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``position``, a non-null integer unique within its group.

    ``splits`` holds the segment width, in bits, of each split level. ``tasks`` is the number of
    partitions, or ``None`` to let Spark decide. ``subkeys`` subdivide the groups.
    """

    keys: tuple[str, ...]
    position: str
    splits: tuple[int, ...]
    tasks: int | None = None
    subkeys: tuple[str, ...] = ()

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str], position: str) -> Self:
        """Count the rows, and sample the keys and positions to plan the split levels for the largest group.

        The result can be reused for any DataFrame derived from ``rows`` by filtering or adding columns.
        """
        spark = rows.sparkSession
        skewed = _find_skewed_groups(rows, keys, position, limit=1)
        return cls(
            tuple(keys),
            position,
            _plan_split_levels(spark, skewed[0].span) if skewed else (),
            _estimate_num_partitions(spark, rows.count()),
        )

    def refine(self, *keys: str) -> Self:
        """Subdivide the groups by additional keys. Rows already partitioned by group need no extra shuffle."""
        return replace(self, subkeys=(*self.subkeys, *keys))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the group keys, unless groups are split, so that windows over subgroups share one shuffle."""
        if self.splits:
            return rows
        return (
            rows.repartition(self.tasks, *self.keys)
            if self.tasks
            else rows.repartition(*self.keys)
        )

    def running(self, rows: DataFrame, /, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate, replacing any existing column of the same name."""
        input_df = rows.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        if self.tasks:
            # Spark skips this shuffle if the rows are already partitioned this way.
            input_df = self.gather(input_df)
        return _compute_running_aggregates(
            input_df,
            (*self.keys, *self.subkeys),
            self.position,
            aggregates,
            self.splits,
            self.tasks,
        )

    def store_if_split(self, rows: DataFrame) -> DataFrame:
        """Materialize between ``running`` calls if groups are split, since a split pass reads its input twice."""
        return scratch_table(rows) if self.splits else rows


def apply_per_group(
    rows: DataFrame,
    key: str,
    position: str,
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply a per-group transformation, splitting only the groups that need it.

    A few skewed groups are processed separately from the rest, so that one hot key does not put the
    whole table through the extra passes.
    """
    spark = rows.sparkSession
    unsplit_groups = OrderedGroups(
        (key,), position, (), _estimate_num_partitions(spark, rows.count())
    )
    skewed = _find_skewed_groups(rows, [key], position, limit=_MAX_ISOLATED_GROUPS + 1)
    if not skewed:
        return transform(rows, unsplit_groups)
    split_groups = replace(
        unsplit_groups, splits=_plan_split_levels(spark, skewed[0].span)
    )
    skewed_keys = [group[key] for group in skewed]
    if len(skewed_keys) > _MAX_ISOLATED_GROUPS or None in skewed_keys:
        return transform(rows, split_groups)
    split_groups = replace(
        split_groups,
        tasks=_estimate_num_partitions(spark, sum(group.size for group in skewed)),
    )
    is_skewed = F.col(key).isin(skewed_keys)
    non_skewed_df = rows.filter(~is_skewed | F.col(key).isNull())
    return transform(non_skewed_df, unsplit_groups).unionByName(
        transform(rows.filter(is_skewed), split_groups)
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, sized for at most ``row_count`` rows, so that each task aggregates few keys.

    All rows of a key are shuffled to one task without map-side aggregation, so pre-aggregate hot keys.
    """
    num_partitions = _estimate_num_partitions(rows.sparkSession, row_count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def _find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], position: str, limit: int
) -> list[Row]:
    """Return groups estimated to exceed one segment, starting with those that have too many segments for one task."""
    bits = segment_bits(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SEGMENT / (1 << bits))
    segment = F.shiftright(position, bits)
    return (
        rows.select(*keys, position)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            (F.count("*") / fraction).alias("size"),
            (F.max(segment) - F.min(segment)).alias("span"),
        )
        .filter(f"size > {1 << bits}")
        .withColumn(
            "span", F.expr(f"if(size > {1 << bits + _EXTRA_SUMMARY_BITS}, span, 0)")
        )
        .orderBy(F.desc("span"))
        .take(limit)
    )


def _plan_split_levels(spark: SparkSession, span: int) -> tuple[int, ...]:
    """Return the split levels needed for the summaries of a group spanning ``span`` segments to fit in one task."""
    bits = segment_bits(spark)
    summary_bits = bits + _EXTRA_SUMMARY_BITS
    return (bits, *[summary_bits] * (max(0, span.bit_length() - 1) // summary_bits))


def _estimate_num_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count rounded up to a multiple of the core count, or ``None`` if the rows fit in one task."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if rows_per_task < 1:
        raise ValueError(
            f"{ROWS_PER_TASK_SETTING} must be positive, not {rows_per_task}"
        )
    if row_count <= rows_per_task:
        return None
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(row_count / (cores * rows_per_task))


def _compute_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    splits: Sequence[int],
    num_partitions: int | None = None,
) -> DataFrame:
    if not splits:
        return _apply_window_aggregates(rows, keys, position, aggregates)
    segment_col = f"_segment{len(splits)}"
    rows = rows.withColumn(segment_col, F.shiftright(position, splits[0]))
    summaries = rows.groupBy(*keys, segment_col).agg(
        *(
            _summarize_segment(agg, F.col(name), F.col(position)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    exclusive_aggregates = {
        name: replace(agg, inclusive=False) for name, agg in aggregates.items()
    }
    seeds = _compute_running_aggregates(
        summaries, keys, segment_col, exclusive_aggregates, splits[1:]
    )
    seeded_df = rows.unionByName(seeds, allowMissingColumns=True)
    if num_partitions:
        seeded_df = seeded_df.repartition(num_partitions, *keys, segment_col)
    return (
        _apply_window_aggregates(seeded_df, [*keys, segment_col], position, aggregates)
        .filter(F.col(position).isNotNull())
        .drop(segment_col)
    )


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Seed rows have a null position and sort first in both directions. Window frames never start at
    # the current row, because Spark would recompute such a frame for every row.
    @cache
    def build_window(end: int, backward: bool = False) -> WindowSpec:
        order = (
            F.desc_nulls_first(position) if backward else F.asc_nulls_first(position)
        )
        return (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, end)
        )

    def build_aggregate_column(name: str, agg: RunningAggregate) -> Column:
        end = 0 if agg.inclusive else -1
        if agg.combine == "nearest":
            return F.last(name, ignorenulls=True).over(build_window(end, agg.backward))
        if agg.combine == "max":
            return F.max(name).over(build_window(end, agg.backward))
        if agg.combine == "group_min":
            return F.min(name).over(build_window(Window.unboundedFollowing))
        if not agg.backward:
            return _sum_over(F.col(name), build_window(end))
        # Compute the suffix sum as the total minus the prefix sum to avoid a descending sort.
        prefix_sum = _sum_over(
            F.when(F.col(position).isNotNull(), F.col(name)),
            build_window(-1 if agg.inclusive else 0),
        )
        return (
            _sum_over(F.col(name), build_window(Window.unboundedFollowing)) - prefix_sum
        )

    return rows.withColumns(
        {name: build_aggregate_column(name, agg) for name, agg in aggregates.items()}
    )


def _sum_over(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _summarize_segment(
    agg: RunningAggregate, value: Column, position: Column
) -> Column:
    if agg.combine != "nearest":
        return {"sum": F.sum, "max": F.max, "group_min": F.min}[agg.combine](value)
    agg_func = F.min_by if agg.backward else F.max_by
    return agg_func(value, F.when(value.isNotNull(), position))
