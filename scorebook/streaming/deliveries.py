"""Streaming jobs that ingest log file deliveries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scorebook.concurrency import run_concurrently
from scorebook.operators.joins import broadcast_if_small
from scorebook.operators.rows import repartition_if_few_splits
from scorebook.plans.publish import TableSet
from scorebook.plans.staging import ORPHAN_QUARANTINE, cluster_by_tag, stage_pieces
from scorebook.plans.tables import game_info
from scorebook.sinks.keyed import KeyedTable
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.files import game_pieces, game_records, spread, stored_pieces
from scorebook.storage import checkpoint, scratch_table
from scorebook.streaming.runner import start_stream

# Append-only tables with one row per record. game_info is upserted instead.
APPENDED_TABLES = (
    "game_events",
    "game_data",
    "game_rosters",
    "umpire_change_events",
    "comments",
    "adjustments",
)

CURRENT_INFO_KEYS = ("hometeam", "visteam", "date", "attendance", "temp", "timeofgame")

# Number of low bits in a record id that hold its rank within the batch. The high bits hold the batch id.
_RANK_BITS = 40


class FileIngest:
    """Appends every delivery's records to the typed tables exactly once.

    Each table tracks its committed batch ids, so a batch replayed after a crash writes only the
    missing data. ``record_id`` is unique across batches and deterministic on replay.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._schemas: dict[str, StructType] = {}

    def start(
        self, deliveries_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_stream(
            deliveries_df, self._warehouse, "file_ingest", self.store, trigger_interval
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch of deliveries and append its rows to each table."""
        file_key = ["delivery_id", "source_file"]
        chunks_df = stored_pieces(
            repartition_if_few_splits(batch_df, batch_df), file_key
        )
        records_df, orphans_df = stage_pieces(
            chunks_df, file_key, first_id=batch_id << _RANK_BITS
        )
        log_df = scratch_table(cluster_by_tag(records_df, "delivery_id"))
        builders = TableSet.standard().only(*APPENDED_TABLES)
        outputs = {
            name: build(log_df, keep=["delivery_id"])
            for name, build in builders.items()
        }
        outputs[ORPHAN_QUARANTINE] = orphans_df
        append_tasks = [
            partial(self._warehouse.append, name, df, batch_id)
            for name, df in outputs.items()
        ]
        run_concurrently(batch_df.sparkSession, append_tasks)
        self._schemas = {name: df.schema for name, df in outputs.items()}

    def publish(self) -> dict[str, DataFrame]:
        """Publish a view of each table's current rows and return the DataFrames by table name."""
        view_tasks = [
            partial(self._warehouse.view, name, self._schemas.get(name))
            for name in APPENDED_TABLES
        ]
        return dict(
            zip(APPENDED_TABLES, run_concurrently(self._warehouse.spark, view_tasks))
        )


class CurrentGameInfo:
    """Maintains one info row per game from that game's latest delivery, regardless of arrival order."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = KeyedTable(warehouse, "current_game_info", ["game_id"])

    def start(
        self, deliveries_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_stream(
            deliveries_df,
            self._warehouse,
            "current_game_info",
            self.store,
            trigger_interval,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the games in a micro-batch of deliveries, skipping those with a newer stored version."""
        chunks_df = spread(
            game_pieces(batch_df, ["delivery_id", "modified_at"]), ["delivery_id"]
        )
        log_df = game_records(chunks_df, tag="info").withColumnRenamed(
            "record_no", "record_id"
        )
        info_df = game_info(
            log_df, keep=["delivery_id", "modified_at"], keys=CURRENT_INFO_KEYS
        )
        version = F.struct("modified_at", "delivery_id")
        latest_df = info_df.groupBy("game_id").agg(
            F.max_by(F.struct(*info_df.columns[1:]), version).alias("row")
        )
        updates_df = latest_df.select("game_id", "row.*")
        if self.table.version() is not None:
            updates_df = checkpoint(updates_df)
            existing_df = self.table.read(
                matching=broadcast_if_small(updates_df.select("game_id"))
            )
            updates_df = updates_df.join(
                existing_df.select("game_id", version.alias("stored")),
                "game_id",
                "left",
            )
            updates_df = updates_df.filter(
                F.col("stored").isNull() | (version > F.col("stored"))
            ).drop("stored")
        self.table.upsert(updates_df, batch_id)
