"""Tests for sinks and shared storage."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorebook import storage
from scorebook.plans.publish import TableSet, publish_tables
from scorebook.sinks import keyed
from scorebook.sinks.csv import CsvSink, write_csv
from scorebook.sinks.jdbc import JdbcSink
from scorebook.sinks.keyed import KeyedTable
from scorebook.sinks.warehouse import Warehouse
from tests.support import make_staged_log, collect_sorted_rows

TEXTS = [
    None,
    " padded ",
    'a,"b"',
    "back\\",
    '\\"',
    "#hash",
    "two\nlines",
    "a\r\nb",
    "加油 ⚾",
    "Z" * 40_000,
    "null",
]


def make_texts_df(spark):
    return spark.createDataFrame(
        [(text, number) for number, text in enumerate(TEXTS)],
        "text string, number short",
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    assert collect_sorted_rows(
        write_csv(make_texts_df(spark), str(tmp_path / "out"))
    ) == collect_sorted_rows(make_texts_df(spark))


def test_jdbc_round_trip_preserves_text_with_partitioned_read(spark):
    sink = JdbcSink.for_session(spark)
    input_df = make_texts_df(spark).union(spark.sql("SELECT '', 1S"))
    stored_df = replace(sink, rows_per_slice=2).publish("notes", input_df)
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        input_df.dtypes,
        collect_sorted_rows(input_df),
    )
    assert stored_df.rdd.getNumPartitions() > 2


@pytest.mark.parametrize(
    "key", ["concat('AAA2019', id) AS game_id", "id * id AS record_id"]
)
def test_jdbc_read_partitions_are_balanced_for_common_prefix_or_skewed_keys(spark, key):
    stored_df = replace(JdbcSink.for_session(spark), rows_per_slice=500).publish(
        "games", spark.range(2000).selectExpr(key)
    )
    partition_sizes = [
        size for _, size in stored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (4, 2000) and max(
        partition_sizes
    ) < 650


def test_jdbc_load_is_retried_after_duplicate_insert(spark, monkeypatch):
    original_insert = JdbcSink._insert
    duplicate_flags = iter([True, False])

    def insert_with_duplicates(sink, name, df):
        original_insert(sink, name, df.union(df) if next(duplicate_flags) else df)

    monkeypatch.setattr(JdbcSink, "_insert", insert_with_duplicates)
    assert JdbcSink.for_session(spark).publish("numbers", spark.range(5)).count() == 5


@pytest.mark.parametrize("kind", ["csv", "database"])
def test_sinks_without_map_support_serialize_maps_to_json(spark, tmp_path, kind):
    sink = CsvSink(str(tmp_path)) if kind == "csv" else JdbcSink.for_session(spark)
    published = publish_tables(
        make_staged_log(spark, "id,G\nradj,p1"),
        sink,
        TableSet.standard().only("adjustments"),
    )
    expected_json = '{"event_name":"Runner Adjustment","player_id":"p1","base":null}'
    assert collect_sorted_rows(published["adjustments"]) == [
        (1, "G", "radj", expected_json)
    ]


def test_catalog_view_persists_across_sessions(spark, application, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database="default")
    warehouse.publish("lasting", spark.range(3))
    warehouse.publish("lasting", spark.range(2))
    assert application.newSession().table("default.lasting").count() == 2
    warehouse.withdraw("lasting")
    assert not spark.catalog.tableExists("default.lasting")


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "/abs"])
def test_rejects_path_traversal_in_table_name(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path)).path(name)


def test_publish_does_not_overwrite_non_table_folder(spark, tmp_path):
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "2019.EVN").write_text("id,G")
    for sink in (Warehouse(spark, str(tmp_path)), CsvSink(str(tmp_path))):
        with pytest.raises(FileExistsError):
            sink.publish("events", spark.range(1))
    assert (tmp_path / "events" / "2019.EVN").exists()


def test_materialize_returns_stable_rows_and_cleans_up_on_exit(spark):
    with storage.materialize(
        spark.range(9).select(F.expr("uuid()").alias("key"))
    ) as materialized_df:
        assert materialized_df.intersect(materialized_df).count() == 9
        data_file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.parent.exists()


def test_scratch_scope_deletes_intermediate_data_and_keeps_result(spark):
    with storage.scratch_scope(spark) as keep:
        checkpointed_df = storage.checkpoint(spark.range(5))
        scratch_df = storage.scratch_table(checkpointed_df)
        scratch_folders = [
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get(),
            scratch_df.inputFiles()[0],
        ]
        result_df = keep(scratch_df)
    assert result_df.count() == 5 and not any(
        storage.exists(spark, folder) for folder in scratch_folders
    )


def test_retains_last_two_versions_written_by_current_process(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("numbers", spark.range(1))
    monkeypatch.setattr(storage, "_own_folders", set())
    for size in (2, 3, 4, 5):
        warehouse.write("numbers", spark.range(size))
    assert warehouse.read("numbers").count() == 5
    assert [
        spark.read.parquet(folder).count() for folder in warehouse.superseded()
    ] == [1, 4]


def test_default_warehouse_uses_spark_warehouse_dir_unless_configured(spark, tmp_path):
    assert Warehouse.at(spark).folder.startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    spark.conf.set("spark.scorebook.warehouse", str(tmp_path))
    spark.conf.set("spark.scorebook.database", "default")
    assert Warehouse.at(spark) == Warehouse(spark, str(tmp_path), "default")


def test_list_names_preserves_special_characters(spark, tmp_path):
    assert (
        storage.list_names(spark, str(tmp_path))
        == storage.list_names(spark, str(tmp_path / "missing"))
        == []
    )
    for name in ("b, c", "a%20z"):
        (tmp_path / name).touch()
    assert storage.list_names(spark, str(tmp_path)) == ["a%20z", "b, c"]


def test_removes_only_folders_owned_by_current_process(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.create_owned_folder(spark, str(tmp_path))
    assert not storage.remove_owned_folder(spark, str(tmp_path)) and tmp_path.exists()


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "value int, key string").coalesce(1)


def test_keyed_table_upsert_replaces_groups_and_is_idempotent_and_atomic(
    spark, tmp_path
):
    table = KeyedTable(Warehouse(spark, str(tmp_path)), "pairs", ["key"])
    assert table.read() is None
    table.upsert(pairs(spark, (1, "a"), (2, "a"), (3, "b"), (4, "c")), 0)
    table.upsert(pairs(spark, (5, "a")), 1, cleared=pairs(spark, (0, "b")))
    table.upsert(pairs(spark, (6, "replayed")), 1)
    with pytest.raises(ValueError, match="already past"):
        table.upsert(pairs(spark, (6, "restarted from scratch")), 0)
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            pairs(spark, (7, "c")).filter(F.raise_error("disk full").isNull()), 2
        )
    assert collect_sorted_rows(table.read()) == [(4, "c"), (5, "a")]
    table.upsert(pairs(spark, (8, "b")), 2)
    assert collect_sorted_rows(table.read()) == [(4, "c"), (5, "a"), (8, "b")]
    assert collect_sorted_rows(table.read(as_of=0), "value") == [(1,), (2,), (3,), (4,)]
    for database in (None, "default"):
        reopened = Warehouse(spark.newSession(), str(tmp_path), database)
        assert collect_sorted_rows(reopened.attach()["pairs"]) == [
            (4, "c"),
            (5, "a"),
            (8, "b"),
        ]


def test_keyed_table_compacts_changes_into_full_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MIN_CHANGES_TO_FOLD", 2)
    table = KeyedTable(Warehouse(spark, str(tmp_path)), "pairs", ["key"])
    for value, key in enumerate("aba"):
        table.upsert(pairs(spark, (value, key)))
    assert collect_sorted_rows(table.read()) == [(1, "b"), (2, "a")]
    assert all("2-full" in file for file in table.read().inputFiles())
    assert collect_sorted_rows(table.read(as_of=1)) == [(0, "a"), (1, "b")]
