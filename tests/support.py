"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
import warnings
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scorebook.sources.tables import SCHEMAS
from scorebook.statements import statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to ``data_dir`` and return its path. Tables are empty unless rows are given."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def make_input_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def parse_staged_rows(text):
    """Parse inline log text into staged rows, using zero-based line numbers as record IDs."""
    game_id = None
    for record_id, fields in enumerate(
        csv.reader(line.strip() for line in text.strip().splitlines())
    ):
        game_id = fields[1] if fields[0] == "id" else game_id
        yield (
            record_id,
            game_id,
            *[field or None for field in (fields + [""] * 7)[:7]],
        )


def make_staged_log(spark, text):
    return make_input_df(spark, "staged_records", parse_staged_rows(text))


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def utc_datetime(day, month=1):
    return datetime(2024, month, day, tzinfo=UTC)


def run_statement(name, data_dir):
    """Run one of the library's SQL statements in DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement(name)).to_arrow_table()


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    values = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            field_matches = (
                (
                    math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                    if type(a) is type(b) is float
                    else a == b
                )
                for a, b in zip(actual_row, expected_row, strict=True)
            )
            assert all(field_matches), f"{actual_row} != {expected_row}"


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""

    def get_column_types(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
