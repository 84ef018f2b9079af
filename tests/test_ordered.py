"""Test running aggregates and global offsets against sequential reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from scorebook.operators.numbering import with_offsets
from scorebook.operators.ordered import (
    SEGMENT_BITS_SETTING,
    OrderedGroups,
    group_min,
    last_non_null,
    max_before,
    sum_after,
    sum_before,
    next_non_null,
)
from tests.support import collect_sorted_rows


def random_rows():
    rng = random.Random(5)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(-40, 200),
        *(rng.randrange(1 << 40) for _ in range(60)),
    }
    return [
        (
            rng.choice(["hot", "hot", "a", None]),
            position,
            rng.choice([None, None, 1, 5, -2]),
        )
        for position in positions
    ]


def reference_running_aggregates(rows):
    for current_key, current_position, current_value in rows:
        non_null_rows = sorted(
            (position, value)
            for key, position, value in rows
            if key == current_key and value is not None
        )
        preceding = [
            value for position, value in non_null_rows if position < current_position
        ]
        following = [
            value for position, value in non_null_rows if position > current_position
        ]
        previous_value = preceding[-1] if preceding else None
        yield (
            current_position,
            previous_value,
            previous_value if current_value is None else current_value,
            following[0] if following else None,
            sum(preceding),
            sum(following) + (current_value or 0),
            max(preceding, default=None),
            non_null_rows[0][0],
        )


@pytest.mark.parametrize("splits", [(), (2,), (3, 4, 20)])
def test_running_aggregates_match_reference_regardless_of_splits(spark, splits):
    rows, value_col = random_rows(), F.col("value")
    result_df = OrderedGroups(("key",), "place", splits).running(
        spark.createDataFrame(rows, "key string, place long, value int"),
        previous=last_non_null(value_col),
        filled=last_non_null(value_col, inclusive=True),
        following=next_non_null(value_col),
        so_far=sum_before(value_col),
        from_here=sum_after(value_col, inclusive=True),
        peak=max_before(value_col),
        first_filled=group_min(F.when(value_col.isNotNull(), F.col("place"))),
    )
    assert collect_sorted_rows(result_df.drop("key", "value")) == sorted(
        reference_running_aggregates(rows)
    )


@pytest.mark.parametrize(
    ("hot_rows", "stride", "levels"),
    [
        (0, 1, 0),
        (4, 1, 0),
        (200, 1, 1),
        (200, 1 << 30, 1),
        (3000, 1, 2),
        (3000, 256, 3),
    ],
)
def test_groups_use_minimum_required_split_levels(spark, hot_rows, stride, levels):
    spark.conf.set(SEGMENT_BITS_SETTING, "2")
    df = spark.range(4000).selectExpr(
        f"if(id < {hot_rows}, -1, id) AS key", f"id * {stride} AS place"
    )
    assert len(OrderedGroups.measure(df, ["key"], "place").splits) == levels


def test_skewed_group_is_distributed_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1_200_000).selectExpr(
        "if(id % 3 = 0, -1, id div 200) AS key", "id"
    )
    running_counts_df = OrderedGroups.measure(df, ["key"], "id").running(
        df, earlier=sum_before(F.lit(1))
    )
    hot_key_df = running_counts_df.withColumn("task", F.spark_partition_id()).filter(
        "key = -1"
    )
    partition_stats = (
        hot_key_df.groupBy("task")
        .agg(F.count("*"), F.expr("bool_and(earlier * 3 = id)"))
        .collect()
    )
    assert all(is_correct for _, _, is_correct in partition_stats)
    assert max(row_count for _, row_count, _ in partition_stats) < 400_000 / 3


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_offsets_do_not_depend_on_partitioning(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = dict(sorted((f"f{i}", i % 5) for i in range(90)))
    result_df = with_offsets(
        spark.createDataFrame(list(sizes.items())[::-1], "name string, n int"),
        ["name"],
        "at",
        "n",
    )
    assert collect_sorted_rows(result_df, "name", "at") == list(
        zip(sizes, accumulate(sizes.values(), initial=0))
    )
