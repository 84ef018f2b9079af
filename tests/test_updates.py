"""Tests that corrections, incremental loads and season overwrites match a full rebuild and leave other data unchanged."""

import pytest
from pyspark.sql import functions as F

from scorebook.plans import queries, seasons
from scorebook.plans.corrections import Corrections
from scorebook.plans.incremental import IncrementalPlays
from scorebook.plans.staging import stage_current_files, write_staged_log
from scorebook.plans.tables import game_events
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.tables import read_table
from tests.support import (
    utc_datetime,
    make_input_df,
    make_staged_log,
    collect_sorted_rows,
)

LOG = """
    id,KEPT
    com,as it was
    id,FIXED
    com,wrong
    com,surplus
"""
DELIVERIES = [
    (
        1,
        "events/a",
        utc_datetime(9),
        b"com,orphan\nid,FIXED\ncom,newest\nid,NEW\ncom,first\nid,FIXED\ncom,second block",
    ),
    (2, "events/b", utc_datetime(2), b"id,FIXED\ncom,late but older"),
    (3, "events/c", utc_datetime(9), b"id,NEW\ncom,same time but later"),
]
EXPECTED_MERGED_GAMES = {
    "KEPT": ["KEPT", "as it was"],
    "FIXED": ["FIXED", "newest", "FIXED", "second block"],
    "NEW": ["NEW", "same time but later"],
}


def collect_records_by_game(log_df):
    rows = collect_sorted_rows(log_df, "record_id", "game_id", "col2")
    assert len({row[0] for row in rows}) == len(rows)
    return {
        game_id: [text for _, row_game_id, text in rows if row_game_id == game_id]
        for _, game_id, _ in rows
    }


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("first_id", [0, 2**63 - 6])
def test_merge_replaces_entire_games_and_assigns_unused_record_ids(
    spark, tmp_path, first_id
):
    log_df = make_staged_log(spark, LOG).withColumn(
        "record_id", F.col("record_id") + first_id
    )
    merged_df = Corrections(
        log_df, make_input_df(spark, "log_files", DELIVERIES)
    ).merge(Warehouse(spark, str(tmp_path)))
    assert collect_records_by_game(merged_df) == EXPECTED_MERGED_GAMES
    assert collect_sorted_rows(
        merged_df.join(log_df, "record_id", "left_semi"), "record_id", "game_id"
    ) == [
        (first_id, "KEPT"),
        (first_id + 1, "KEPT"),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).read("quarantine_orphans"), "line"
    ) == [("com,orphan",)]


@pytest.mark.parametrize(
    ("order", "in_place"), [((0, 1, 2, 0), False), ((2, 1, 0), True)]
)
def test_sequential_merges_are_order_independent(spark, tmp_path, order, in_place):
    log_df = make_staged_log(spark, LOG)
    warehouse = Warehouse(spark, str(tmp_path))
    versions = []
    for index in order:
        corrections = Corrections(
            log_df, make_input_df(spark, "log_files", [DELIVERIES[index]])
        )
        log_df = corrections.merge(warehouse, in_place and bool(versions))
        versions.append((log_df, collect_records_by_game(log_df)))
    assert collect_records_by_game(log_df) == EXPECTED_MERGED_GAMES
    retained_versions = versions if in_place else versions[-2:]
    assert all(
        collect_records_by_game(version_df) == expected
        for version_df, expected in retained_versions
    )
    assert len(warehouse.table("merged_log").superseded()) == (0 if in_place else 1)


def test_incremental_load_matches_full_rebuild_and_rerun_writes_nothing(
    spark, odd_dir, tmp_path
):
    deliveries_df = read_table(spark, odd_dir, "log_files")
    store = IncrementalPlays(Warehouse(spark, str(tmp_path)))
    for batch in range(3):
        store.refresh(deliveries_df.filter(F.col("delivery_id") % 3 == batch))
    incremental_df = store.plays.read()
    rebuilt_df = game_events(
        stage_current_files(deliveries_df).records, keep=["source_file"]
    )
    assert collect_sorted_rows(incremental_df.drop("record_id")) == collect_sorted_rows(
        rebuilt_df.drop("record_id")
    )
    assert (
        incremental_df.select("record_id").distinct().count() == incremental_df.count()
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_sorted_rows(
        store.refresh(deliveries_df).select("change").distinct()
    ) == [("unchanged",)]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_rewrites_only_changed_files_and_deletes_rows_for_emptied_files(
    spark, tmp_path
):
    content_prefix = b"id,G\nplay,1,0,p1,00,X,"
    first_batch = [
        (delivery_id, f"events/{name}", utc_datetime(1), content_prefix + b"K")
        for delivery_id, name in enumerate("abc")
    ]
    second_batch = [
        (3, "events/a", utc_datetime(2), content_prefix + b"K"),
        (4, "events/b", utc_datetime(2), content_prefix + b"W"),
        (5, "events/c", utc_datetime(2), b""),
    ]
    store = IncrementalPlays(Warehouse(spark, str(tmp_path)))
    store.refresh(make_input_df(spark, "log_files", first_batch))
    rows_before = collect_sorted_rows(
        store.plays.read().filter("source_file = 'events/a'")
    )
    changes_df = store.refresh(
        make_input_df(spark, "log_files", first_batch + second_batch)
    )
    assert collect_sorted_rows(changes_df) == [
        ("events/a", "unchanged", 3),
        ("events/b", "changed", 4),
        ("events/c", "changed", 5),
    ]
    assert collect_sorted_rows(
        store.plays.read(), "source_file", "play_description"
    ) == [("events/a", "K"), ("events/b", "W")]
    assert (
        collect_sorted_rows(store.plays.read().filter("source_file = 'events/a'"))
        == rows_before
    )


def test_replace_season_leaves_other_partitions_unchanged(spark, tmp_path):
    game_dates = {"A": "2018-05-01", "B": "2019/05/01", "C": "soon"}
    log_df = make_staged_log(
        spark,
        "\n".join(
            f"id,{game_id}\ninfo,date,{date}\nplay,1,0,p1,00,X,K"
            for game_id, date in game_dates.items()
        ),
    )
    plays_df = seasons.plays_with_seasons(log_df, seasons.game_calendar(log_df))
    warehouse = Warehouse(spark, str(tmp_path))
    seasons.publish_all_seasons(plays_df, warehouse)
    (other_partition_dir,) = tmp_path.glob("plays_by_season/*/season=2018")
    mtimes_before = get_file_mtimes(other_partition_dir)
    result_df = seasons.replace_season(
        plays_df.withColumn("player_id", F.lit("p2")), warehouse, 2019
    )
    assert collect_sorted_rows(result_df, "season", "player_id") == [
        (None, "p1"),
        (2018, "p1"),
        (2019, "p2"),
    ]
    assert mtimes_before and get_file_mtimes(other_partition_dir) == mtimes_before
