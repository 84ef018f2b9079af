"""Load the plays table incrementally, parsing only new or changed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.concurrency import run_concurrently
from scorebook.operators.joins import broadcast_if_small
from scorebook.plans.staging import ORPHAN_QUARANTINE, stage_pieces
from scorebook.plans.tables import game_events
from scorebook.sinks.keyed import KeyedTable
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.files import current_versions, stored_pieces
from scorebook.storage import checkpoint, scratch_scope, scratch_table

LOADED_FILES = "loaded_files"

_VERSION_COLUMNS = ["modified_at", "delivery_id"]


class IncrementalPlays:
    """A warehouse's ``game_events`` table, keyed by source file, with a manifest of the loaded file versions."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.plays = KeyedTable(warehouse, "game_events", ["source_file"])
        self.orphans = KeyedTable(warehouse, ORPHAN_QUARANTINE, ["source_file"])
        self.loaded_files = KeyedTable(warehouse, LOADED_FILES, ["source_file"])

    def refresh(self, deliveries: DataFrame) -> DataFrame:
        """Load new and changed files from ``deliveries``; return each path's ``change`` and current ``delivery_id``.

        Only versions newer than the loaded ones are hashed, and only those whose hash differs are
        parsed. The manifest is written last, so an interrupted run is safe to retry. A run that
        finds nothing new reads no file contents and writes nothing. If another job has overwritten
        the plays or quarantine table since the last run, every file is treated as new.
        """
        manifest = self.loaded_files.read()
        if manifest is not None and None in (
            self.plays.version(),
            self.orphans.version(),
        ):
            self.loaded_files.overwrite(manifest.limit(0))
            manifest = None
        versions = checkpoint(
            _compare_file_versions(current_versions(deliveries), manifest)
        )
        unchanged_files = versions.filter("NOT is_newer").selectExpr(
            "source_file", "'unchanged' AS change", "delivery_id"
        )
        newer_versions = versions.filter("is_newer").select(
            "delivery_id", "loaded_sha256"
        )
        if manifest is not None and newer_versions.isEmpty():
            return unchanged_files

        files = deliveries.join(
            broadcast_if_small(newer_versions), "delivery_id"
        ).withColumn("sha256", F.sha2("content", 256))
        change_expr = "CASE sha256 = loaded_sha256 WHEN true THEN 'unchanged' WHEN false THEN 'changed' ELSE 'added' END"
        with scratch_scope(self._spark) as retain:
            files = scratch_table(files.withColumn("change", F.expr(change_expr)))
            self._reload(files.filter("change != 'unchanged'"))
            self.loaded_files.upsert(
                files.select("source_file", *_VERSION_COLUMNS, "sha256")
            )
            return unchanged_files.union(retain(files.select(*unchanged_files.columns)))

    def _reload(self, files: DataFrame) -> None:
        existing_plays = self.plays.read()
        first_id = (
            0
            if existing_plays is None
            else existing_plays.selectExpr("coalesce(max(record_id) + 1, 0)").first()[0]
        )
        staging = stage_pieces(
            stored_pieces(files, ["source_file"]), ["source_file"], first_id=first_id
        )
        writes = [
            lambda: self.plays.upsert(
                game_events(staging.records, keep=["source_file"]), cleared=files
            ),
            lambda: self.orphans.upsert(staging.orphans, cleared=files),
        ]
        run_concurrently(self._spark, writes)


def _compare_file_versions(
    incoming_df: DataFrame, manifest: DataFrame | None
) -> DataFrame:
    """Return each incoming path's latest ``delivery_id``, whether it ``is_newer`` than the loaded one, and the loaded hash."""
    if manifest is None:
        return incoming_df.selectExpr(
            "source_file",
            "delivery_id",
            "true AS is_newer",
            "string(NULL) AS loaded_sha256",
        )
    versions = incoming_df.select(
        "source_file", F.struct(*_VERSION_COLUMNS).alias("offered")
    ).join(
        manifest.select(
            "source_file", F.struct(*_VERSION_COLUMNS).alias("loaded"), "sha256"
        ),
        "source_file",
        "left",
    )
    return versions.selectExpr(
        "source_file",
        "greatest(offered, loaded).delivery_id AS delivery_id",
        "loaded IS NULL OR offered > loaded AS is_newer",
        "sha256 AS loaded_sha256",
    )
