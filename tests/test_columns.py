"""Tests for type casting and the column and row operators."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType

from scorebook.functions.maps import map_to_json, tagged_map
from scorebook.operators.columns import (
    cast_columns,
    project,
    rename_columns,
    split_to_columns,
)
from scorebook.operators.pivot import find_pivot_keys, pivot_attributes
from scorebook.operators.rows import union_all
from tests.support import collect_sorted_rows

CAST_CASES = {
    "short": {
        " 7 ": 7,
        "7.9": 7,
        "7.": 7,
        "-.5": 0,
        "+3": 3,
        "-32768.9": -32768,
        "32768": None,
        "0" * 30 + "1": 1,
    }
    | dict.fromkeys([".", "-", "", "1e4", "12,500", "7 7", "٣"]),
    "long": {"9223372036854775807.99": 2**63 - 1, "9223372036854775808": None},
    "boolean": {
        "1": True,
        "\tYes ": True,
        "T": True,
        "false": False,
        "N": False,
        "2": None,
        "tr": None,
        "": None,
    },
    "date": {
        "2021-07-13": date(2021, 7, 13),
        " 2021-07-13 23:59:59 ": date(2021, 7, 13),
    }
    | dict.fromkeys(
        ["2021/07/13", "2021-02-29", "2021-07-13 later", "0000-01-01", "today"]
    ),
    "timestamp": {
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-07-13T09:05": datetime(2021, 7, 13, 9, 5),
        " 2021-07-13": datetime(2021, 7, 13),
    }
    | dict.fromkeys(["15:05", "2021-07-13 24:00:00", "2021/07/13 3:05PM", "now"]),
    "double": {"1.5": 1.5, "many": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("target", CAST_CASES)
def test_invalid_strings_cast_to_null_regardless_of_ansi_mode(spark, target, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = spark.createDataFrame(
        [(text, text) for text in CAST_CASES[target]], "text string, value string"
    )
    assert (
        dict(collect_sorted_rows(cast_columns(df, {target: ["value"]})))
        == CAST_CASES[target]
    )


def test_cast_columns_validates_mapping_and_preserves_column_order(spark):
    df = spark.sql("SELECT '1' AS `a.b`, 2.9D AS c, '0' AS d")
    with pytest.raises(TypeError, match="list"):
        cast_columns(df, {"int": ["c"], "short": "d"})
    assert cast_columns(df, {}) is df
    cast_df = cast_columns(df, {ShortType(): ["a.b", "c", "d"], "boolean": ["d"]})
    assert cast_df.dtypes == [("a.b", "smallint"), ("c", "smallint"), ("d", "boolean")]
    assert collect_sorted_rows(cast_df) == [(1, 2, False)]


def test_rename_swaps_names_and_ignores_missing_columns(spark):
    renamed_df = rename_columns(
        spark.sql("SELECT 1 AS a, 2 AS b, 3 AS `c d`"), {"a": "b", "b": "a", "z": "y"}
    )
    assert renamed_df.first().asDict() == {"b": 1, "a": 2, "c d": 3}


def test_project_replaces_in_place_and_appends(spark):
    result_df = project(
        spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c"),
        "c",
        "a",
        c=F.col("b") * 5,
        rows=F.lit(7),
    )
    assert list(result_df.first().asDict().items()) == [
        ("c", 10),
        ("a", 1),
        ("rows", 7),
    ]


def test_split_infers_column_count_from_widest_row(spark):
    df = spark.createDataFrame([("x",), ('a,"b,,',), (None,)], "text string")
    assert collect_sorted_rows(split_to_columns(df, "text").drop("text")) == [
        (None, None, None, None),
        ("a", '"b', "", ""),
        ("x", None, None, None),
    ]
    assert split_to_columns(df, "text", width=2).columns == ["text", "csv0", "csv1"]
    assert split_to_columns(df.limit(0), "text").columns == ["text"]


def test_union_resolves_columns_by_position_without_mutating_input(spark):
    dfs = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 1 AS b, 2 AS a")]
    union_df = union_all(dfs)
    assert (union_df.columns, collect_sorted_rows(union_df), len(dfs)) == (
        ["a", "b"],
        [(1, 2), (1, 2)],
        2,
    )
    with pytest.raises(ValueError):
        union_all([])


def test_tagged_map_keeps_null_fields_and_skips_unknown_tags(spark):
    df = spark.createDataFrame(
        [("t", 'é"\\', None), ("other", "x", "y")], "tag string, a string, b string"
    )
    map_col = tagged_map(
        F.col("tag"), [F.col("a"), F.col("b")], {"t": ("Label", "z", "y")}
    )
    assert collect_sorted_rows(df.select(map_to_json(map_col))) == [
        (None,),
        (r'{"event_name":"Label","z":"é\"\\","y":null}',),
    ]


def make_attributes_df(spark, rows):
    return spark.createDataFrame(
        rows, "id string, key string, value string, place long"
    )


def test_pivot_uses_literal_column_names_and_reports_collisions(spark):
    keys = ["a.b", None, "temp", "Temp", "ID", "id", "x`y"]
    df = make_attributes_df(
        spark,
        [("g", key, f"v{position}", position) for position, key in enumerate(keys)],
    )
    pivot_keys = find_pivot_keys(df, ["id"], "key", always=["date"])
    assert pivot_keys.columns == ["a.b", "date", "null", "temp", "x`y"]
    assert collect_sorted_rows(pivot_keys.clash_report(spark)) == [
        ("ID", "id"),
        ("Temp", "temp"),
        ("id", "id"),
    ]
    assert collect_sorted_rows(
        pivot_attributes(df, ["id"], "key", "value", "place")
    ) == [("g", "v0", "v1", "v2", "v6")]


@pytest.mark.parametrize("width", [0, 3, 70])
def test_pivot_takes_first_non_null_value(spark, width):
    keys = [f"k{i:02d}" for i in range(width)]
    rows = [
        ("g", key, value, position)
        for key in keys
        for position, value in [(5, "late"), (1, None), (3, key)]
    ]
    df = make_attributes_df(
        spark, [*rows, ("g", "unwanted", "x", 0), ("h", "unwanted", "x", 0)]
    )
    pivoted_df = pivot_attributes(df, ["id"], "key", "value", "place", keys)
    assert collect_sorted_rows(pivoted_df) == [("g", *keys), ("h", *[None] * width)]


def test_pivot_raises_when_keys_exceed_pivot_max_values(spark):
    spark.conf.set("spark.sql.pivotMaxValues", "2")
    with pytest.raises(ValueError, match="pivotMaxValues"):
        find_pivot_keys(
            make_attributes_df(spark, [("g", key, "v", 0) for key in "abc"]),
            ["id"],
            "key",
        )
