"""Crash-safe, idempotent upserts into warehouse tables.

Each upsert writes a delta containing only the changed keys, so its cost scales with the change. Deltas are
compacted into a new snapshot once there are too many or their total size approaches that of the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.sinks.warehouse import Warehouse
from scorebook.storage import get_size_bytes
from scorebook.versions import Version, keyed_table_kind

MIN_CHANGES_TO_FOLD = 8
MAX_UNCOMPACTED_CHANGES = 256


class KeyedTable:
    """A warehouse table in which all rows with the same ``keys`` are replaced together.

    Keys must not be null. A table of the same name written by another kind of job is treated as missing,
    and the first write overwrites it.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self._warehouse = warehouse
        self._name = name
        self._stored = warehouse.table(name)
        self._keys = list(keys)

    def version(self) -> int | None:
        """Return the latest committed version number, or None before the first write."""
        versions = self._live_versions()
        return versions[-1].number if versions else None

    def read(
        self,
        as_of: int | None = None,
        since: int = 0,
        matching: DataFrame | None = None,
    ) -> DataFrame | None:
        """Read the latest version, optionally up to ``as_of``. Return None if there is no such version.

        Two arguments help avoid reading the full table. With ``since``, keys last written
        before that version may be skipped. ``matching`` holds values for a subset of the key columns;
        non-matching rows are filtered out before the versions are merged.
        """
        if not (live := self._live_versions(as_of)):
            return None
        deltas = [
            version
            for version in live[1:]
            if version.number >= min(since, live[-1].number)
        ]
        return self._stored.merged(
            None if deltas and since > live[0].number else live[0],
            *deltas,
            matching=matching,
        )

    def publish(self) -> DataFrame:
        """Refresh the table's view to the latest version and return its rows."""
        return self._warehouse.view(self._name)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table. ``rows`` may be derived from its current version."""
        latest_version = self.version()
        self._write(rows, 0 if latest_version is None else latest_version + 1)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows for every key in ``rows``, and delete keys that appear only in ``cleared``.

        Streaming jobs pass their batch id as ``version``. Rewriting the latest version is a
        no-op, which makes batch replays idempotent.
        """
        versions = self._live_versions()
        if not versions:
            if version and self._stored.live_versions():
                raise ValueError(
                    f"another job has replaced {self._stored.folder} since version {version - 1}"
                )
            self._write(rows, version or 0)
            return
        number = versions[-1].number + 1 if version is None else version
        if number == versions[-1].number:
            return
        if number < versions[-1].number:
            raise ValueError(
                f"{self._stored.folder} is already past version {number}; has its stream lost its place?"
            )
        delta_df = rows.withColumn("_is_row", F.lit(True))
        if cleared is not None:
            delta_df = delta_df.unionByName(
                cleared.select(*self._keys), allowMissingColumns=True
            )
        self._write(
            delta_df.withColumn("_version", F.lit(number).cast("long")),
            number,
            changing=versions[0],
        )
        if self._is_worth_folding():
            self._write(self.read(), number)

    def _write(
        self, rows: DataFrame, number: int, changing: Version | None = None
    ) -> None:
        self._stored.commit(
            self._stored.draft(rows, keyed_table_kind(self._keys), number, changing)
        )

    def _is_worth_folding(self) -> bool:
        snapshot_path, *delta_paths = map(self._stored.path, self._live_versions())
        if len(delta_paths) >= MAX_UNCOMPACTED_CHANGES:
            return True
        if len(delta_paths) % MIN_CHANGES_TO_FOLD:
            return False
        spark = self._warehouse.spark
        return 2 * sum(
            get_size_bytes(spark, path) for path in delta_paths
        ) >= get_size_bytes(spark, snapshot_path)

    def _live_versions(self, as_of: int | None = None) -> list[Version]:
        return [
            version
            for version in self._stored.live_versions(as_of)
            if version.kind == keyed_table_kind(self._keys)
        ]
