"""The versioned layout shared by all stored tables, and the logic that resolves their current files.

Every write goes to a new Parquet folder inside the table's folder, and is committed by an empty
marker file with the same name. Writes are therefore atomic for readers on any file system, and a
failed write leaves existing data intact. A table consists of its latest snapshot (a *full* version)
plus subsequent deltas (*changes* versions), which either append rows or replace rows by key.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.operators.joins import lookup
from scorebook.storage import (
    exists,
    list_names,
    create_owned_folder,
    remove_owned_folder,
    write_marker,
)

SNAPSHOT_KIND = "whole"
APPEND_KIND = "appended"

_COMMIT_MARKER_FOLDER = "_complete"
_VERSION_NAME_PATTERN = re.compile(r"\d+-\d+-(full|changes)-\w+-.+")


def keyed_table_kind(keys: Sequence[str]) -> str:
    """Return the ``kind`` string for a table upserted on the given key columns."""
    return "-".join(["by", *keys])


class Version(NamedTuple):
    """Identifies a write. Each snapshot starts a ``generation``; ``number`` is set by the writer, e.g. a batch id."""

    generation: int
    number: int
    extent: str
    kind: str
    tag: str

    @classmethod
    def parse(cls, name: str) -> Self:
        """Parse a version from its :attr:`name`."""
        generation, number, extent, tag, kind = name.split("-", 4)
        return cls(int(generation), int(number), extent, kind, tag)

    @property
    def name(self) -> str:
        """The name of the version's folder and commit marker."""
        return (
            f"{self.generation:06d}-{self.number}-{self.extent}-{self.tag}-{self.kind}"
        )


class StoredTable:
    """Manages the versions in a table's folder. Only one job may write to a table at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, version: Version) -> str:
        """Return the Parquet folder of a version."""
        return f"{self.folder}/{version.name}"

    def live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the latest snapshot and its deltas up to version number ``as_of``; empty before the first commit."""
        snapshots = self._marked("full")
        if as_of is not None:
            snapshots = [
                snapshot
                for snapshot in snapshots
                if snapshot.number <= as_of and snapshot.kind == snapshots[-1].kind
            ]
        if not snapshots:
            return []
        deltas = self._marked(f"after-{snapshots[-1].generation}")
        return [
            snapshots[-1],
            *(delta for delta in deltas if as_of is None or delta.number <= as_of),
        ]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the current rows. Passing ``schema`` avoids a schema inference job."""
        versions = self.live_versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder} yet")
        if len(versions) == 1 or versions[0].kind == APPEND_KIND:
            return self.scan(*versions, schema=schema)
        return self.merged(*versions)

    def scan(self, *versions: Version, schema: StructType | None = None) -> DataFrame:
        """Read the raw rows of the given versions without merging them."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*map(self.path, versions))

    def merged(
        self,
        snapshot: Version | None,
        *deltas: Version,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Merge deltas by key into an optional snapshot, first filtering both to the keys in ``matching``."""

        def scan_matching(*versions: Version) -> DataFrame:
            df = self.scan(*versions)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi").select(df.columns)
            )

        if not deltas:
            return scan_matching(snapshot)
        keys = deltas[0].kind.split("-")[1:]
        latest_changes = changes = scan_matching(*deltas)
        if len(deltas) > 1:
            latest_versions = changes.groupBy(*keys).agg(
                F.max("_version").alias("_version")
            )
            latest_changes = lookup(
                changes, latest_versions, [*keys, "_version"], "left_semi"
            ).select(changes.columns)
        upserts = latest_changes.filter("_is_row").drop("_version", "_is_row")
        return (
            upserts
            if snapshot is None
            else upserts.unionByName(
                scan_matching(snapshot).join(changes.select(*keys), keys, "left_anti")
            )
        )

    def draft(
        self,
        df: DataFrame,
        kind: str = SNAPSHOT_KIND,
        number: int = 0,
        changing: Version | None = None,
        partition_by: str | None = None,
    ) -> Version:
        """Stage a snapshot, or a delta on the snapshot ``changing``. Readers cannot see it until :meth:`commit`."""
        generation = changing.generation if changing else self._next_generation()
        version = Version(
            generation,
            number,
            "changes" if changing else "full",
            kind,
            uuid.uuid4().hex[:8],
        )
        self._claim_folder()
        create_owned_folder(self.spark, self.path(version))
        try:
            df.write.parquet(
                self.path(version), mode="append", partitionBy=partition_by
            )
        except BaseException:
            self.discard(version)
            raise
        return version

    def commit(self, version: Version) -> None:
        """Commit a staged version, making it visible to readers. This operation is idempotent.

        The previous generation is retained for in-flight readers. Older generations are deleted if
        this process wrote them, and are otherwise listed by :meth:`superseded`.
        """
        marker_group = (
            "full" if version.extent == "full" else f"after-{version.generation}"
        )
        if not exists(
            self.spark,
            marker_path := f"{self.folder}/{_COMMIT_MARKER_FOLDER}/{marker_group}/{version.name}",
        ):
            write_marker(self.spark, marker_path)
        if version.extent == "full" and version.generation > 2:
            for stored_version in self._stored():
                if stored_version.generation < version.generation - 1:
                    remove_owned_folder(self.spark, self.path(stored_version))

    def discard(self, version: Version) -> bool:
        """Delete a staged version if this process wrote it, and return whether it was deleted."""
        removed = remove_owned_folder(self.spark, self.path(version))
        if not list_names(self.spark, self.folder):
            remove_owned_folder(self.spark, self.folder)
        return removed

    def superseded(self) -> list[str]:
        """List the folders that are not part of the current table: earlier generations and uncommitted versions."""
        live = set(self.live_versions())
        return [self.path(version) for version in self._stored() if version not in live]

    def _next_generation(self) -> int:
        return (
            max((snapshot.generation for snapshot in self._marked("full")), default=0)
            + 1
        )

    def _marked(self, marker_group: str) -> list[Version]:
        return sorted(
            map(
                Version.parse,
                list_names(
                    self.spark, f"{self.folder}/{_COMMIT_MARKER_FOLDER}/{marker_group}"
                ),
            )
        )

    def _stored(self) -> list[Version]:
        return [
            Version.parse(name)
            for name in list_names(self.spark, self.folder)
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def _claim_folder(self) -> None:
        if not exists(self.spark, self.folder):
            create_owned_folder(self.spark, self.folder)
        elif not exists(self.spark, f"{self.folder}/{_COMMIT_MARKER_FOLDER}"):
            if list_names(self.spark, self.folder) and not self._stored():
                raise FileExistsError(
                    f"{self.folder} is not a table of this library, and is left as it is"
                )
