"""Build a set of tables from one staged log and write them to a sink."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.concurrency import run_concurrently, started
from scorebook.operators.rows import union_with_label
from scorebook.plans import tables
from scorebook.sinks.warehouse import Warehouse, validate_table_name
from scorebook.versions import Version

TableBuilder = Callable[[DataFrame], DataFrame]


class Sink(Protocol):
    """An output destination outside the warehouse, such as a database or a CSV directory."""

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` and return its stored rows."""

    def reopen(self, name: str, df: DataFrame) -> DataFrame:
        """Read back a table that was previously published from ``df``."""


class TableSet(Mapping[str, TableBuilder]):
    """An ordered registry of the table builders that a refresh runs, keyed by table name."""

    def __init__(self, builders: Mapping[str, TableBuilder]):
        self._builders = {}
        for name, builder in builders.items():
            self.register(builder, name)

    @classmethod
    def standard(cls) -> Self:
        """Return a new set of the seven built-in tables, which callers can extend with custom tables."""
        return cls(
            {
                "game_events": tables.game_events,
                "game_info": tables.game_info,
                "game_data": tables.game_data,
                "game_rosters": tables.game_rosters,
                "umpire_change_events": tables.umpire_change_events,
                "comments": tables.comments,
                "adjustments": tables.adjustments,
            }
        )

    def register(self, builder: TableBuilder, name: str | None = None) -> TableBuilder:
        """Register a builder under ``name``, which defaults to the function's name. Also works as a decorator."""
        name = validate_table_name(name or builder.__name__)
        if name.lower() in map(str.lower, self._builders):
            raise ValueError(f"a table named {name} is already registered")
        self._builders[name] = builder
        return builder

    def only(self, *names: str) -> Self:
        """Return a new set containing only the named tables."""
        return type(self)({name: self._builders[name] for name in names})

    def __getitem__(self, name: str) -> TableBuilder:
        return self._builders[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def publish_tables(
    log: DataFrame, sink: Warehouse | Sink, table_set: TableSet | None = None
) -> dict[str, DataFrame]:
    """Rebuild and overwrite the tables concurrently, and return each one as read back from the sink.

    In a warehouse, no table is replaced unless all writes succeed. Every table scans ``log``, so
    it should be materialized.
    """
    spark, table_set = log.sparkSession, (
        TableSet.standard() if table_set is None else table_set
    )

    def publish_table(name: str) -> DataFrame:
        return sink.publish(name, table_set[name](log))

    def write_draft(name: str) -> tuple[str, Version, StructType]:
        df = table_set[name](log)
        return name, sink.table(name).draft(df), df.schema

    def commit_draft(name: str, version: Version, schema: StructType) -> DataFrame:
        sink.table(name).commit(version)
        return sink.view(name, schema)

    if not isinstance(sink, Warehouse):
        return dict(
            zip(
                table_set,
                run_concurrently(
                    spark, [partial(publish_table, name) for name in table_set]
                ),
            )
        )
    with started(spark, [partial(write_draft, name) for name in table_set]) as futures:
        drafts = [future.result() for future in futures if future.exception() is None]
    if len(drafts) < len(futures):
        for name, version, _ in drafts:
            sink.table(name).discard(version)
        raise next(future.exception() for future in futures if future.exception())
    return dict(
        zip(
            table_set,
            run_concurrently(
                spark, [partial(commit_draft, *draft) for draft in drafts]
            ),
        )
    )


def count_table_rows(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and ``game_count``, with zeros for an empty table."""
    spark = next(iter(published.values())).sparkSession
    game_ids = union_with_label(
        {name: table.select("game_id") for name, table in published.items()},
        "table_name",
    )
    placeholder_rows = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(published))), F.lit(None)
    )
    return (
        game_ids.union(placeholder_rows)
        .groupBy("table_name")
        .agg(
            F.count("game_id").alias("row_count"),
            F.count_distinct("game_id").alias("game_count"),
        )
    )


def count_rows_per_game(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts per game, with one column per table, using a single shuffle."""
    game_ids = union_with_label(
        {name: table.select("game_id") for name, table in published.items()},
        "table_name",
    )
    return game_ids.groupBy("game_id").agg(
        *(F.count_if(F.col("table_name") == name).alias(name) for name in published)
    )
