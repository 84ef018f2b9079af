"""A directory of Parquet tables that can be queried by name in Spark SQL."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.operators.columns import quote_name
from scorebook.sources.tables import read_parquet
from scorebook.storage import (
    list_names,
    new_output_folder,
    qualify_path,
    require_replaceable,
)
from scorebook.versions import APPEND_KIND, StoredTable

FOLDER_SETTING = "spark.scorebook.warehouse"
DATABASE_SETTING = "spark.scorebook.database"

_TABLE_NAME_PATTERN = re.compile(r"\w[\w-]*")


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a safe directory name, preventing path traversal out of the warehouse."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a table name may hold only letters, digits, underscores and hyphens: {name!r}"
        )
    return name


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with plain Parquet for external tools, and return a DataFrame that reads it."""
    require_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return read_parquet(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df``."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def publish_view(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create or replace a view over Parquet files, without copying them, and return its rows.

    The view is temporary unless a catalog ``database`` is given to persist it in.
    """
    view_name = quote_name(name)
    if database is None:
        read_parquet(spark, path, schema).createOrReplaceTempView(view_name)
    else:
        view_name = f"{quote_name(database)}.{view_name}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{quote_name(qualify_path(spark, path))}"
        )
    return spark.table(view_name)


@dataclass(frozen=True)
class Warehouse:
    """A job's output directory and table catalog. Each table is a subdirectory of :mod:`~scorebook.versions`."""

    spark: SparkSession
    folder: str
    database: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str | None = None, database: str | None = None
    ) -> Self:
        """Open a warehouse, defaulting to the session config and then to a new directory under Spark's warehouse."""
        folder = (
            folder or spark.conf.get(FOLDER_SETTING, None) or new_output_folder(spark)
        )
        return cls(spark, folder, database or spark.conf.get(DATABASE_SETTING, None))

    def path(self, name: str) -> str:
        """Return the subdirectory path for ``name``."""
        return f"{self.folder}/{validate_table_name(name)}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to a versioned table."""
        return StoredTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, regardless of which job wrote them."""
        return self.table(name).read()

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return its stored rows. A failed write leaves the table unchanged."""
        table = self.table(name)
        version = table.draft(df, partition_by=partition_by)
        table.commit(version)
        return table.scan(version, schema=df.schema)

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch to a table. Batch 0 initializes a new table."""
        table = self.table(name)
        versions = [
            version for version in table.live_versions() if version.kind == APPEND_KIND
        ]
        expected = versions[-1].number + 1 if versions else 0
        if batch_id == expected:
            table.commit(
                table.draft(
                    df,
                    APPEND_KIND,
                    batch_id,
                    changing=versions[0] if versions else None,
                )
            )
        elif batch_id != expected - 1:
            raise ValueError(
                f"{table.folder} expects batch {expected}, not {batch_id}; did another job write to it?"
            )

    def view(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Create or refresh the view over a table's current rows and return it as a DataFrame."""
        table = self.table(name)
        if self.database is None:
            table.read(schema).createOrReplaceTempView(quote_name(name))
            return self.spark.table(quote_name(name))
        versions = table.live_versions()
        if len(versions) > 1 and versions[0].kind != APPEND_KIND:
            # A catalog view reads the files directly, so upsert deltas must be compacted first.
            versions = [
                table.draft(table.read(), versions[0].kind, versions[-1].number)
            ]
            table.commit(versions[0])
        version_names = ",".join(version.name for version in versions)
        return publish_view(
            self.spark,
            name,
            f"{table.folder}/{{{version_names}}}",
            schema,
            self.database,
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, refresh its view, and return the view as a DataFrame."""
        self.write(name, df)
        return self.view(name, df.schema)

    def attach(self) -> dict[str, DataFrame]:
        """Discover the tables in the warehouse directory and register a view for each."""
        return {
            name: self.view(name)
            for name, table in self._subfolders().items()
            if table.live_versions()
        }

    def superseded(self) -> list[str]:
        """List the directories that no table references. Their owner can delete them once no job is running."""
        return [
            path for table in self._subfolders().values() for path in table.superseded()
        ]

    def withdraw(self, name: str) -> None:
        """Drop a table's view if it exists, without deleting the data files."""
        if self.database is None:
            self.spark.catalog.dropTempView(name)
        else:
            self.spark.sql(
                f"DROP VIEW IF EXISTS {quote_name(self.database)}.{quote_name(name)}"
            )

    def _subfolders(self) -> Mapping[str, StoredTable]:
        return {
            name: self.table(name)
            for name in list_names(self.spark, self.folder)
            if _TABLE_NAME_PATTERN.fullmatch(name)
        }
