from collections import Counter
from itertools import combinations

from scorebook.llm.partitioning import (
    TILE_KEYS,
    bounded_sample,
    with_group_offsets,
    replicate_to_tiles,
)
from tests.support import collect_sorted_rows


def test_offsets_reset_per_group_when_group_spans_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, None if n % 50 == 1 else "hot" if n % 2 == 0 else f"g{n % 7}", n % 5)
        for n in range(600)
    ]
    running_totals, expected = Counter(), []
    for n, group, size in rows:
        expected.append((n, running_totals[group] if group else 0))
        running_totals[group] += size
    df = spark.createDataFrame(rows, "n int, group string, size int")
    assert (
        collect_sorted_rows(
            with_group_offsets(df, "group", ["n"], "offset", size="size"), "n", "offset"
        )
        == expected
    )


def test_tiles_are_bounded_and_cover_all_pairs_within_group(spark):
    df = spark.range(130).selectExpr("id", "if(id < 120, 0, 1) AS group")
    tiles = {}
    for row in replicate_to_tiles(df, "group", "id", block_rows=12).collect():
        tiles.setdefault((row.group, *(row[name] for name in TILE_KEYS)), []).append(
            row.id
        )
    covered_pairs = {
        pair for members in tiles.values() for pair in combinations(sorted(members), 2)
    }
    assert covered_pairs == {
        *combinations(range(120), 2),
        *combinations(range(120, 130), 2),
    }
    assert max(map(len, tiles.values())) <= 48


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        collect_sorted_rows(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 40, 5000)
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )
