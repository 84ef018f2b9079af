"""Merge new and corrected games into a staged log, and report the changes.

All records of a game come from a single delivery: the latest one that contains it, ordered by
``modified_at`` and then ``delivery_id``. The result is therefore independent of arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.concurrency import run_concurrently
from scorebook.functions.casts import to_integer
from scorebook.layout import FIELDS
from scorebook.operators.joins import broadcast_if_small, lookup
from scorebook.operators.rows import repartition_if_few_splits
from scorebook.plans.staging import ORPHAN_QUARANTINE, stage_pieces
from scorebook.sinks.keyed import KeyedTable
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.files import game_records, orphan_lines, spread, stored_pieces
from scorebook.storage import checkpoint

MERGED_LOG = "merged_log"

_VERSION_COLUMNS = ["modified_at", "delivery_id"]
_MAX_RECORD_ID = 2**63 - 1


class Corrections:
    """The changes that a set of deliveries makes to a staged log.

    The constructor decodes the files once and lists the log's games in one pass, writing both to scratch storage.
    ``log`` may be the output of an earlier merge; games it already has from a newer delivery are left unchanged.
    """

    def __init__(self, log: DataFrame, deliveries: DataFrame):
        self._log = log
        steps = [
            lambda: stored_pieces(
                repartition_if_few_splits(deliveries, deliveries),
                ["source_file", *_VERSION_COLUMNS],
            ),
            lambda: checkpoint(_staged_games(log)),
        ]
        self._pieces, self._staged_games = run_concurrently(log.sparkSession, steps)
        pieces_by_game = self._pieces.filter("game_id != ''").groupBy("game_id")
        latest_versions = pieces_by_game.agg(
            F.max(F.struct(*_VERSION_COLUMNS)).alias("offered")
        )
        if "stored" in self._staged_games.columns:
            latest_versions = latest_versions.join(
                self._staged_games, "game_id", "left"
            ).filter("stored IS NULL OR offered >= stored")
        self._winners = checkpoint(
            latest_versions.select("game_id", "offered.delivery_id")
        )
        self._delivered_games = broadcast_if_small(self._winners.select("game_id"))

    def merge(self, warehouse: Warehouse, in_place: bool = False) -> DataFrame:
        """Merge the delivered games into the log, write it as the next version of ``merged_log``, and return it.

        Other games keep their record ids. Delivered records get unused ids in log order, and carry
        their delivery's ``modified_at`` and ``delivery_id``. If the log is that table's current
        version, ``in_place`` upserts only the delivered games instead of rewriting the table.
        """
        staging = stage_pieces(
            self._pieces_of(self._winners),
            _VERSION_COLUMNS,
            first_id=self._first_free_id(),
        )
        incoming_df = staging.records.drop("record_no")
        table = KeyedTable(warehouse, MERGED_LOG, ["game_id"])
        if in_place:
            write_log = partial(
                table.upsert,
                self._log.limit(0).unionByName(incoming_df, allowMissingColumns=True),
            )
        else:
            unchanged_df = self._log.join(
                self._delivered_games, "game_id", "left_anti"
            ).select(*self._log.columns)
            write_log = partial(
                table.overwrite,
                unchanged_df.unionByName(incoming_df, allowMissingColumns=True),
            )
        write_orphans = partial(
            warehouse.write,
            ORPHAN_QUARANTINE,
            orphan_lines(self._pieces.drop("line_count")),
        )
        run_concurrently(warehouse.spark, [write_log, write_orphans])
        return table.publish()

    def merge_report(self, merged_log: DataFrame) -> DataFrame:
        """Return the merge action (kept, replaced or inserted) and summary statistics for each game in ``merged_log``."""
        is_attendance = F.expr(
            "event_type = 'info' AND col2 = 'attendance' AND col3 IS NOT NULL"
        )
        attendance, rank = (
            F.when(is_attendance, value)
            for value in (to_integer(F.col("col3")), F.col("record_id"))
        )
        game_stats = merged_log.groupBy("game_id").agg(
            F.count("*").alias("record_count"),
            F.expr("count_if(event_type = 'play')").alias("play_count"),
            F.min_by(attendance, rank).alias("attendance"),
        )
        replaced_games = self._reissued_games().withColumn("was_staged", F.lit(True))
        action_expr = "CASE WHEN was_staged THEN 'replaced' WHEN delivery_id IS NULL THEN 'kept' ELSE 'inserted' END"
        return (
            game_stats.join(self._winners, "game_id", "left")
            .join(replaced_games, "game_id", "left")
            .withColumn("action", F.expr(action_expr))
            .select(
                "game_id",
                "action",
                "delivery_id",
                "record_count",
                "play_count",
                "attendance",
            )
        )

    def differences(self) -> DataFrame:
        """Return the records whose occurrence count would change, for games already in the log."""
        latest_versions = checkpoint(
            self._winners.join(self._reissued_games(), "game_id", "left_semi")
        )
        existing_df = self._log.join(self._delivered_games, "game_id", "left_semi")
        incoming_df = game_records(
            spread(self._pieces_of(latest_versions), ["delivery_id"])
        )
        combined_df = existing_df.select(
            "game_id", *FIELDS, F.lit(False).alias("is_new")
        ).union(incoming_df.select("game_id", *FIELDS, F.lit(True)))
        counts = combined_df.groupBy("game_id", *FIELDS).agg(
            F.expr("count_if(NOT is_new) AS old_count"),
            F.expr("count_if(is_new) AS new_count"),
        )
        return counts.filter("old_count != new_count")

    def _pieces_of(self, versions: DataFrame) -> DataFrame:
        return lookup(self._pieces, versions, ["game_id", "delivery_id"], "left_semi")

    def _reissued_games(self) -> DataFrame:
        return self._staged_games.select("game_id").join(
            self._delivered_games, "game_id", "left_semi"
        )

    def _first_free_id(self) -> int:
        """Return the start of an unused id range above the log's ids, or below them if that would overflow."""
        min_id, max_id = self._staged_games.agg(
            F.min("lowest_id"), F.max("highest_id")
        ).first()
        if max_id is None or max_id < _MAX_RECORD_ID // 2:
            return 0 if max_id is None else max_id + 1
        num_ids = self._pieces.agg(F.sum("line_count")).first()[0] or 1
        if max_id + num_ids <= _MAX_RECORD_ID:
            return max_id + 1
        if min_id - 2 * num_ids >= -_MAX_RECORD_ID:
            return min_id - num_ids
        raise OverflowError(
            "the log's record ids span the whole range; stage it again to renumber them"
        )


def _staged_games(log: DataFrame) -> DataFrame:
    """Return each game's record id range and, for a previously merged log, its ``stored`` version."""
    aggregates = [
        F.min("record_id").alias("lowest_id"),
        F.max("record_id").alias("highest_id"),
    ]
    if set(_VERSION_COLUMNS) <= set(log.columns):
        aggregates.append(
            F.max(
                F.when(F.col("delivery_id").isNotNull(), F.struct(*_VERSION_COLUMNS))
            ).alias("stored")
        )
    return log.groupBy("game_id").agg(*aggregates)
