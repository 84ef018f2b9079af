"""Tests that the data per task stays bounded as the log grows."""

import re

import pytest
from pyspark.sql import functions as F

from scorebook.analytics.runners import build_game_states
from scorebook.catalog import entry_points
from scorebook.operators.joins import lookup
from scorebook.operators.ordered import (
    ROWS_PER_TASK_SETTING,
    SEGMENT_BITS_SETTING,
    OrderedGroups,
    apply_per_group,
    sum_before,
)
from scorebook.plans.seasons import game_calendar, with_calendar
from scorebook.sources.tables import read_staged_log
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_staged_log,
    collect_sorted_rows,
    run_statement,
    parse_staged_rows,
    write_tables,
)


@pytest.fixture
def runs(monkeypatch):
    """Capture each DataFrame returned by OrderedGroups.running."""
    captured_dfs = []
    original_running = OrderedGroups.running

    def running_spy(groups, rows, /, **aggregates):
        captured_dfs.append(original_running(groups, rows, **aggregates))
        return captured_dfs[-1]

    monkeypatch.setattr(OrderedGroups, "running", running_spy)
    return captured_dfs


def count_earlier(rows, groups):
    return groups.running(rows, earlier=sum_before(F.lit(1)))


@pytest.mark.parametrize("size", [10_000, 40_000])
@pytest.mark.parametrize("group_size", [10, 5000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, size, group_size):
    spark.conf.set(ROWS_PER_TASK_SETTING, "1000")
    spark.conf.set(SEGMENT_BITS_SETTING, "5")
    input_df = spark.range(size).selectExpr(f"id div {group_size} AS key", "id")
    groups = OrderedGroups.measure(input_df, ["key"], "id")
    for result_df in (
        count_earlier(input_df, groups),
        apply_per_group(input_df, "key", "id", count_earlier),
    ):
        grouped_by_task = result_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        task_stats = grouped_by_task.agg(
            F.count("*"), F.expr(f"bool_and(earlier = id % {group_size})")
        ).collect()
        assert all(is_correct for _, _, is_correct in task_stats)
        assert sum(row_count for _, row_count, _ in task_stats) == size
        assert max(row_count for _, row_count, _ in task_stats) < 2000


def test_running_aggregates_over_subgroups_share_one_shuffle(spark, odd_dir):
    spark.conf.set(ROWS_PER_TASK_SETTING, read_staged_log(spark, odd_dir).count() // 2)
    plan = executed_plan(entry_points()["charge_runs_to_pitchers"](spark, odd_dir))
    assert re.findall(r"Exchange .*\), (\w+)", plan) == ["REPARTITION_BY_NUM"]


def test_fielders_column_is_included_in_only_one_sort(spark, odd_dir, runs):
    build_game_states(
        read_staged_log(spark, odd_dir),
        OrderedGroups(("game_id",), "record_id", splits=()),
        fielders=True,
    )
    assert sum("fielders" in df.columns for df in runs) == 1


@pytest.mark.parametrize(
    "name",
    [
        "official_box_scores",
        "pitching_decisions",
        "charge_runs_to_pitchers",
        "plate_appearance_hands",
        "player_run_values",
        "batter_pitcher_matchups",
        "plays_with_defense",
        "win_probability_model",
        "base_out_states",
        "batters_not_in_lineup",
        "markov_run_expectancy",
    ],
)
def test_game_sort_partition_count_scales_with_log_size(spark, odd_dir, runs, name):
    expected = collect_sorted_rows(entry_points()[name](spark, odd_dir))
    runs.clear()
    spark.conf.set(ROWS_PER_TASK_SETTING, read_staged_log(spark, odd_dir).count() // 12)
    assert_same_rows(
        collect_sorted_rows(entry_points()[name](spark, odd_dir)), expected
    )
    assert runs
    for df in runs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        num_partitions, shuffle_origin = re.search(
            r"Exchange hashpartitioning\(game_id.*, (\d+)\), (\w+)", plan
        ).groups()
        assert int(num_partitions) >= 12 and shuffle_origin == "REPARTITION_BY_NUM"


def test_plate_appearances_join_player_register_with_shuffled_hash_join(spark, odd_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = executed_plan(entry_points()["plate_appearance_hands"](spark, odd_dir))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    ("name", "module"),
    [
        ("player_run_values", "plans.seasons"),
        ("batter_pitcher_matchups", "plans.seasons"),
        ("win_probability_model", "models.win_probability"),
        ("markov_run_expectancy", "plans.seasons"),
    ],
)
def test_plays_join_games_with_shuffled_hash_join(
    spark, odd_dir, monkeypatch, name, module
):
    captured_dfs = []

    def lookup_spy(*args):
        captured_dfs.append(lookup(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(f"scorebook.{module}.lookup", lookup_spy)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    entry_points()[name](spark, odd_dir)
    [joined_df] = captured_dfs
    outermost_join = re.search(
        r"\w+Join .*", joined_df._jdf.queryExecution().executedPlan().toString()
    )[0]
    assert (
        outermost_join.startswith("ShuffledHashJoin") and "BuildRight" in outermost_join
    )


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    """Write a skewed synthetic log: one 200-play game and thirty 6-play games with recurring matchups."""
    lines = []
    for game_index, num_plays in enumerate([200, *[6] * 30]):
        lines += [
            f"id,G{game_index}",
            f"info,date,2024/05/{game_index + 1:02d}",
            f"start,pitcher{game_index % 4},Name,1,0,1",
        ]
        lines += [
            f"play,{play_index // 3 + 1},0,batter{play_index % 5},02,CCS,K"
            for play_index in range(num_plays)
        ]
    return write_tables(
        tmp_path_factory.mktemp("uneven"),
        staged_records=parse_staged_rows("\n".join(lines)),
    )


@pytest.mark.parametrize("name", ["batter_pitcher_matchups", "pitcher_workload"])
def test_small_games_are_aggregated_and_joined_to_dates_before_union(
    spark, uneven_dir, name
):
    spark.conf.set(ROWS_PER_TASK_SETTING, "40")
    spark.conf.set(SEGMENT_BITS_SETTING, "5")
    result_df = entry_points()[name](spark, uneven_dir)
    after_union, union, _ = executed_plan(result_df).partition("Union")
    assert union and "game_id" not in after_union
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(run_statement(name, uneven_dir)),
    )


def test_matchup_aggregation_partition_count_scales_with_log_size(spark, uneven_dir):
    spark.conf.set(
        ROWS_PER_TASK_SETTING, read_staged_log(spark, uneven_dir).count() // 12
    )
    result_df = entry_points()["batter_pitcher_matchups"](spark, uneven_dir)
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(batter_id.*, (\d+)\)", executed_plan(result_df)
    )
    assert int(num_partitions) >= 12
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(run_statement("batter_pitcher_matchups", uneven_dir)),
    )


@pytest.mark.parametrize(
    "name", ["markov_run_expectancy", "run_expectancy", "batter_pitcher_matchups"]
)
def test_date_filter_is_pushed_down_to_info_record_scan(spark, uneven_dir, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    scans = re.findall(
        r"PushedFilters: .*", executed_plan(entry_points()[name](spark, uneven_dir))
    )
    [info_scan] = [scan for scan in scans if "EqualTo(event_type,info)" in scan]
    assert "EqualTo(col2,date)" in info_scan


def test_single_column_calendar_lookup_matches_full_calendar_join(spark):
    log_df = make_staged_log(
        spark,
        """
        id,FULL
        info,date,
        info,date,2024/05/01
        info,date,2023/05/01
        info,inputtime,2024/05/02 09:30PM
        info,hometeam,AAA
        info,visteam,BBB
        info,site,PARK1
        id,UNDATED
        info,site,PARK2
        id,BARE
        """,
    )
    games_df = log_df.select("game_id").distinct()
    calendar_df = game_calendar(log_df)
    expected = games_df.join(calendar_df, "game_id", "left").toArrow()
    for column in calendar_df.drop("game_id").columns:
        assert collect_sorted_rows(
            with_calendar(games_df, log_df, column)
        ) == collect_sorted_rows(expected, "game_id", column)
