"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from scorebook.analytics.runners import build_game_states
from scorebook.catalog import entry_points
from scorebook.operators.blocks import MAX_NAMED_SEGMENTS
from scorebook.operators.joins import broadcast_if_small, lookup
from scorebook.operators.ordered import (
    SEGMENT_BITS_SETTING,
    OrderedGroups,
    apply_per_group,
    sum_before,
)
from scorebook.plans.publish import TableSet
from scorebook.plans.staging import stage_current_files, stage_lines
from scorebook.sources.lines import filter_log_files
from scorebook.sources.tables import read_staged_log, read_table
from tests.support import executed_plan, collect_sorted_rows, write_tables


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)(?<!Reused)Exchange (\w+)(?:\((\w+))?", plan)


@pytest.mark.parametrize("name", TableSet.standard())
def test_table_uses_single_filtered_scan_without_python_udfs(spark, odd_dir, name):
    plan = executed_plan(TableSet.standard()[name](read_staged_log(spark, odd_dir)))
    assert plan.count("FileScan") == 1 and "Python" not in plan
    assert re.search(
        r"PushedFilters: \[[^\]]*(EqualTo\(event_type|In\(event_type|StringContains\(col2)",
        plan,
    )
    assert len(find_shuffles(plan)) == (name == "game_info")
    assert ("col7" in plan) == (name == "game_events")


@pytest.mark.parametrize(
    ("stage", "table"), [(stage_lines, "log_lines"), (stage_current_files, "log_files")]
)
def test_staging_avoids_python_udfs_single_partition_and_forced_broadcast(
    spark, odd_dir, stage, table
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = executed_plan(stage(read_table(spark, odd_dir, table)).records)
    assert (
        "Python" not in plan
        and "SinglePartition" not in plan
        and "Broadcast" not in plan
    )


def test_log_directory_filter_is_pushed_down(spark, tmp_path):
    log_paths = ["allstar/é\n", "events/a.EVN", "ngl_b/.b"]
    excluded_paths = [
        "/events/a",
        "Events/a",
        "events",
        "events/",
        "events//a",
        "events/a/",
        "events/a/b",
        "events2/a",
    ]
    data_dir = write_tables(
        tmp_path, log_lines=[(path, 0, "id,x") for path in log_paths + excluded_paths]
    )
    filtered_df = filter_log_files(read_table(spark, data_dir, "log_lines"))
    assert collect_sorted_rows(filtered_df, "source_file") == [
        (path,) for path in log_paths
    ]
    assert re.search(
        r"PushedFilters: \[[^\]]*StringStartsWith\(source_file",
        executed_plan(filtered_df),
    )


def test_orphan_report_rescans_only_files_with_orphans(spark, tmp_path):
    lines = [
        ("events/clean", 0, "id,G"),
        ("events/clean", 1, "com,kept"),
        ("events/headless", 0, "com,lost"),
    ]
    orphans_df = stage_lines(
        read_table(spark, write_tables(tmp_path, log_lines=lines), "log_lines")
    ).orphans
    assert collect_sorted_rows(orphans_df) == [
        ("events/headless", 0, "com,lost", "no_header")
    ]
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(source_file,events/headless\)",
        executed_plan(orphans_df.select("*")),
    )


def test_orphan_report_skips_rescan_when_no_orphans_exist(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        log_lines=[("events/clean", 0, "id,G"), ("events/clean", 1, "com,kept")],
    )
    orphans_df = stage_lines(read_table(spark, data_dir, "log_lines")).orphans
    assert collect_sorted_rows(orphans_df) == [] and "FileScan" not in executed_plan(
        orphans_df
    )


def test_orphan_report_is_complete_when_file_count_exceeds_pushdown_limit(
    spark, tmp_path
):
    orphan_lines = [
        (f"events/{i:05d}", 0, "com,lost") for i in range(MAX_NAMED_SEGMENTS + 5)
    ]
    data_dir = write_tables(
        tmp_path, log_lines=[*orphan_lines, ("events/clean", 0, "id,G")]
    )
    orphans_df = stage_lines(read_table(spark, data_dir, "log_lines")).orphans
    assert collect_sorted_rows(orphans_df) == [
        (*line, "no_header") for line in orphan_lines
    ]


def test_join_with_small_id_table_does_not_shuffle_decoded_lines(spark, odd_dir):
    plan = executed_plan(
        stage_current_files(read_table(spark, odd_dir, "log_files")).records
    )
    assert ("hashpartitioning", "source_file") not in find_shuffles(plan)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        *((name, 0) for name in ("read_records", "sample_whole_games")),
        *((name, 0) for name in ("play_outcomes", "runner_moves", "pitch_events")),
        *(
            (name, 1)
            for name in (
                "base_out_states",
                "lineup_stints",
                "play_comments",
                "charge_runs_to_pitchers",
            )
        ),
        *(
            (name, 1)
            for name in (
                "game_timeline",
                "batters_not_in_lineup",
                "game_completeness",
                "game_scores",
            )
        ),
        ("plays_with_defense", 1),
    ],
)
def test_log_is_scanned_once_and_shuffled_at_most_once(spark, odd_dir, name, expected):
    plan = executed_plan(entry_points()[name](spark, odd_dir))
    assert find_shuffles(plan) == [("hashpartitioning", "game_id")] * expected
    assert plan.count("FileScan") == 1 and "Python" not in plan


def test_game_state_codegen_stays_below_jit_method_size_limit(spark, odd_dir, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    game_groups = OrderedGroups(("game_id",), "record_id", splits=())
    build_game_states(
        read_staged_log(spark, odd_dir), game_groups, fielders=True
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_season_leaders_applies_window_group_limit_before_shuffle(spark, odd_dir):
    plan = executed_plan(entry_points()["season_leaders"](spark, odd_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_lookup_triggers_skew_join_optimization_unlike_plain_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50KB"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50KB")
    skewed_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id div 100) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(5000).groupBy((F.col("id") % 1200).alias("key")).count()
    assert "skew=true" not in executed_plan(
        skewed_df.join(lookup_df, "key", "left").agg(F.max("payload"), F.max("count"))
    )
    assert "skew=true" in executed_plan(
        lookup(skewed_df, lookup_df, "key").agg(F.max("payload"), F.max("count"))
    )


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_table_is_broadcast_only_within_size_limit(spark, max_bytes, is_broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = spark.range(500).join(
        broadcast_if_small(spark.range(100), max_bytes), "id"
    )
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast


def test_only_large_groups_are_split(spark):
    def count_preceding_rows(subset_df, groups):
        return groups.running(subset_df, earlier=sum_before(F.lit(1))).withColumn(
            "was_split", F.lit(bool(groups.splits))
        )

    spark.conf.set(SEGMENT_BITS_SETTING, "3")
    df = spark.range(46).selectExpr(
        "CASE WHEN id < 40 THEN 'hot' WHEN id < 44 THEN 'small' END AS key", "id"
    )
    result_df = (
        apply_per_group(df, "key", "id", count_preceding_rows)
        .groupBy("key", "was_split")
        .agg(F.max("earlier"))
    )
    assert collect_sorted_rows(result_df) == [
        (None, False, 1),
        ("hot", True, 39),
        ("small", False, 3),
    ]
