"""Parse live feed lines into records labelled by game, and derive a scoreboard from them.

Lateness is unbounded: an ``id`` line that arrives days after its plays reassigns them to its game.
A watermark cannot support that, and keeping every line in Spark's state store would limit each feed
to a single task. State is kept in stored tables instead. Each micro-batch rewrites only the rows it
changes, and reads only the earlier batches that contain the affected games.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.concurrency import run_concurrently
from scorebook.functions.notation import with_outcomes
from scorebook.layout import FIELDS, HEADER_TAG
from scorebook.operators.columns import filter_tag
from scorebook.operators.joins import broadcast_if_small, lookup
from scorebook.operators.ordered import OrderedGroups, last_non_null
from scorebook.plans.tables import game_events
from scorebook.sinks.keyed import KeyedTable
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.lines import read_records
from scorebook.storage import checkpoint
from scorebook.streaming.runner import start_stream

_LINE_KEYS = ["feed_id", "seq"]
_GAME_KEYS = ["feed_id", "game_id"]

# A page covers 128 consecutive lines of a feed and is keyed by the highest seq in its range.
_PAGE_KEYS = ["feed_id", "page_end"]
_PAGE_END_EXPR = "seq | 127 AS page_end"


class FeedRecords:
    """Maintains one record per feed and ``seq``, labelled with the game from the nearest preceding ``id`` line.

    Two small index tables hold the ``id`` lines and the first batch that wrote to each page.
    """

    def __init__(self, warehouse: Warehouse, name: str = "feed_records"):
        self._warehouse = warehouse
        self._name = name
        self._headers = KeyedTable(warehouse, f"{name}_headers", _LINE_KEYS)
        self._pages = KeyedTable(warehouse, f"{name}_pages", _PAGE_KEYS)
        self.table = KeyedTable(warehouse, name, _LINE_KEYS)

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_stream(
            lines, self._warehouse, self._name, self.store, trigger_interval
        )

    def store(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one micro-batch and return the new and relabelled records, each with its ``former_game_id``.

        Stored rows are read as of the previous batch, so replaying a batch produces the same changes.
        """
        incoming = read_records(lines.select(*_LINE_KEYS, "line").distinct())
        records = incoming = checkpoint(
            incoming.selectExpr("*", "string(NULL) AS game_id", "true AS is_new")
        )
        pages = incoming.selectExpr(
            "feed_id", _PAGE_END_EXPR, f"{batch_id}L AS first_batch"
        ).distinct()
        if (existing_pages := self._pages.read(as_of=batch_id - 1)) is not None:
            pages = pages.join(existing_pages, _PAGE_KEYS, "left_anti")
            existing = self._context(incoming, as_of=batch_id - 1)
            records = checkpoint(
                incoming.join(existing, _LINE_KEYS, "left_anti").unionByName(
                    existing, allowMissingColumns=True
                )
            )

        header_key = F.expr(f"if(event_type = '{HEADER_TAG}', struct(col2), NULL)")
        labelled = OrderedGroups.measure(records, ["feed_id"], "seq").running(
            records, header=last_non_null(header_key, inclusive=True)
        )
        changed = labelled.filter("is_new OR NOT header.col2 <=> game_id")
        changes = checkpoint(
            changed.selectExpr(
                *_LINE_KEYS,
                *FIELDS,
                "header.col2 AS game_id",
                "game_id AS former_game_id",
            )
        )
        headers = filter_tag(incoming, HEADER_TAG).selectExpr(
            *_LINE_KEYS, "event_type", "col2", "col2 AS game_id"
        )
        upserts = {
            self.table: changes.drop("former_game_id"),
            self._headers: headers,
            self._pages: pages,
        }
        run_concurrently(
            lines.sparkSession,
            [partial(table.upsert, df, batch_id) for table, df in upserts.items()],
        )
        return changes

    def records_of(self, game_keys: DataFrame, as_of: int) -> DataFrame:
        """Return the stored records for the given ``feed_id`` and ``game_id`` pairs."""
        headers = self._headers.read(as_of).join(game_keys, _GAME_KEYS, "left_semi")
        return self._records_after(headers, as_of).join(
            game_keys, _GAME_KEYS, "left_semi"
        )

    def _context(self, incoming: DataFrame, as_of: int) -> DataFrame:
        """Return the stored ``id`` lines of the batch's feeds, plus stored records that follow a new ``id`` line."""
        headers = self._headers.read(
            as_of, matching=broadcast_if_small(incoming.select("feed_id").distinct())
        )
        relabel_candidates = self._records_after(
            filter_tag(incoming, HEADER_TAG), as_of
        )
        return checkpoint(
            relabel_candidates.unionByName(headers, allowMissingColumns=True)
        )

    def _records_after(self, headers: DataFrame, as_of: int) -> DataFrame:
        """Return each feed's stored records after its first row in ``headers``, excluding ``id`` lines."""
        start_seqs = checkpoint(
            headers.groupBy("feed_id").agg(F.min("seq").alias("start"))
        )
        feeds = broadcast_if_small(start_seqs.select("feed_id"))
        pages = lookup(
            self._pages.read(as_of, matching=feeds), start_seqs, "feed_id"
        ).filter("page_end > start")
        min_batch_id = pages.selectExpr(f"coalesce(min(first_batch), {as_of})").first()[
            0
        ]
        records = lookup(
            self.table.read(as_of, min_batch_id, matching=feeds), start_seqs, "feed_id"
        )
        return records.filter(
            f"seq > start AND NOT event_type <=> '{HEADER_TAG}'"
        ).drop("start")


class Scoreboard:
    """Maintains one row per feed and game, recomputing only the games with added or removed plays."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._records = FeedRecords(warehouse, "scoreboard_records")
        self.table = KeyedTable(warehouse, "scoreboard", _GAME_KEYS)

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_stream(
            lines, self._warehouse, "scoreboard", self.store, trigger_interval
        )

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of lines and update the scores of the affected games."""
        changed_plays = filter_tag(self._records.store(lines, batch_id), "play")
        if self.table.version() is None:
            self.table.upsert(score_games(changed_plays), batch_id)
            return
        affected_games = changed_plays.selectExpr(
            "feed_id",
            "explode(array_compact(array(game_id, former_game_id))) AS game_id",
        )
        affected_games = checkpoint(affected_games.distinct())
        records = self._records.records_of(
            broadcast_if_small(affected_games), as_of=batch_id
        )
        self.table.upsert(
            score_games(records.hint("rebalance")), batch_id, cleared=affected_games
        )


def score_games(records: DataFrame) -> DataFrame:
    """Aggregate labelled feed records into each game's score and latest play state."""
    game_records = records.filter("game_id IS NOT NULL").withColumnRenamed(
        "seq", "record_id"
    )
    plays = with_outcomes(game_events(game_records, keep=["feed_id"]))
    scores = plays.groupBy(*_GAME_KEYS).agg(
        F.count("*").alias("plays"),
        F.expr("sum(if(NOT is_home_team, runs, 0)) AS away_score"),
        F.expr("sum(if(is_home_team, runs, 0)) AS home_score"),
        F.max("record_id").alias("last_seq"),
        F.expr(
            "max_by(struct(inning, is_home_team, player_id AS batter_id), record_id) AS last_play"
        ),
    )
    return scores.select("*", "last_play.*").drop("last_play")
