"""Tests for reading lines, files and archives. The corrupt data and malicious paths are synthetic."""

import hashlib
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from scorebook.plans.staging import extract_archives, stage_archives
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.folders import read_file_tree, read_line_tree
from scorebook.sources.lines import header_key, read_records
from tests.support import utc_datetime, make_input_df, collect_sorted_rows, make_zip

LINES = {
    'com,"wind, then rain",x': ["com", "wind, then rain", "x"],
    r'com,"said \"no\", twice"': ["com", 'said "no", twice'],
    'com,"torn, here': ["com", "torn, here"],
    'a,"",, b ': ["a", None, None, " b "],
    'a,"': ["a"],
    "1,2,3,4,5,6,7,8,9": list("1234567"),
    "#no comment,￿,\x00,x": ["#no comment", "￿", "\x00", "x"],
    'com,"say ""hi"", ok"': ["com", '"say ""hi""', ' ok"'],
    'com,"' + r"\"x" * 20_000 + '"': ["com", '"x' * 20_000],
    '"wide"' + ",1" * 30_000: ["wide", *"111111"],
}


def padded(fields):
    return tuple((list(fields) + [None] * 7)[:7])


def parse_log_lines(spark, lines, **options):
    lines_df = make_input_df(
        spark, "log_lines", [("f", line_no, line) for line_no, line in enumerate(lines)]
    )
    return [row[2:] for row in collect_sorted_rows(read_records(lines_df, **options))]


def test_lines_split_into_seven_fields(spark):
    assert parse_log_lines(spark, ["", " \t", "\x1a", *LINES]) == [
        padded(fields) for fields in LINES.values()
    ]


def test_fields_and_csv_options_are_configurable(spark):
    options = {"fields": ["tag", "text"], "csv_options": {"escape": '"'}}
    assert parse_log_lines(spark, ['com,"say ""hi"", ok"'], **options) == [
        ("com", 'say "hi", ok')
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab,"é 加', max_size=5), min_size=1, max_size=9),
        min_size=30,
        max_size=60,
    )
)
def test_quoted_fields_round_trip(application, records):
    lines = [
        ",".join('"' + field.replace('"', '\\"') + '"' for field in record)
        for record in records
    ]
    assert parse_log_lines(application, lines) == [
        padded(field or None for field in record) for record in records
    ]


def test_header_key_matches_parsed_id_records(spark):
    lines = [
        "id,G",
        "id",
        "id,",
        'id,""',
        '"id","G,1"',
        '"id"',
        '"id',
        '"id,G',
        '"id"x,G',
        'id",G',
        " id,G",
        "idle,G",
    ]
    lines_df = make_input_df(
        spark, "log_lines", [("f", line_no, line) for line_no, line in enumerate(lines)]
    )
    for record in read_records(
        lines_df.withColumn("key", header_key(F.col("line")))
    ).collect():
        assert record.key == (
            (record.col2 or "") if record.event_type == "id" else None
        )


def make_archive_df(spark, content):
    return make_input_df(
        spark, "log_archives", [(1, "a.zip", utc_datetime(1), content)]
    )


def extract_members(spark, content, **options):
    chunks_df = extract_archives(
        make_archive_df(spark, content), Warehouse.at(spark), **options
    ).chunks
    return collect_sorted_rows(chunks_df, "member", "status", "content")


def test_extracts_archive_members_and_rejects_unsafe_paths(spark):
    nested_zip = make_zip(("x", b"x"))
    members = [
        ("d/", b""),
        ("d/é", b"old"),
        ("../up", b"x"),
        ("/abs", b"x"),
        ("a..b", b""),
        ("d/é", b"new"),
    ]
    assert extract_members(
        spark, make_zip(*members, ("in.zip", nested_zip), ("big", b"0" * 999))
    ) == [
        ("../up", "unsafe", None),
        ("/abs", "unsafe", None),
        ("a..b", "ok", b""),
        ("big", "ok", b"0" * 999),
        ("d/é", "ok", b"new"),
        ("in.zip", "ok", nested_zip),
    ]


UNCOMPRESSED_ZIP = make_zip(
    ("good", b"fine"), ("bad", b"payload"), compression=zipfile.ZIP_STORED
)
CORRUPT_ARCHIVES = {
    "empty": b"",
    "error page": b"<html>busy</html>",
    "cut off": UNCOMPRESSED_ZIP[:-9],
    "cut off after an inner archive": make_zip(
        ("inner.zip", UNCOMPRESSED_ZIP), compression=zipfile.ZIP_STORED
    )[:-40],
    "damaged member": UNCOMPRESSED_ZIP.replace(b"payload", b"paYload"),
}


@pytest.mark.parametrize("fault", CORRUPT_ARCHIVES)
def test_corrupt_archive_yields_single_unreadable_row(spark, fault):
    assert extract_members(spark, CORRUPT_ARCHIVES[fault]) == [
        (None, "unreadable", None)
    ]


def test_corruption_detected_after_emitting_chunks_invalidates_archive(spark):
    assert extract_members(
        spark, CORRUPT_ARCHIVES["damaged member"], chunk_bytes=2
    ) == [(None, "unreadable", None)]


def test_reads_log_files_that_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "events").mkdir()
    for name in ("a.EVN", "_b 1%.EVN", ".c.EVN", "_SUCCESS"):
        (tmp_path / "events" / name).write_bytes(b"id,G\r\ncom,x")
    expected_paths = ["events/.c.EVN", "events/_b 1%.EVN", "events/a.EVN"]
    assert collect_sorted_rows(
        read_file_tree(spark, str(tmp_path)), "source_file", "content"
    ) == [(path, b"id,G\r\ncom,x") for path in expected_paths]
    assert collect_sorted_rows(read_line_tree(spark, str(tmp_path))) == [
        (path, *line)
        for path in expected_paths
        for line in enumerate(["id,G", "com,x"])
    ]
