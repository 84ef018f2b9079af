"""Live feed monitoring: line volume, arrival latency and sequence gaps."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.concurrency import run_concurrently
from scorebook.operators.joins import broadcast_if_small
from scorebook.operators.ordered import OrderedGroups, last_non_null, max_before
from scorebook.sinks.keyed import KeyedTable
from scorebook.sinks.warehouse import Warehouse
from scorebook.storage import checkpoint
from scorebook.streaming.runner import start_stream

LATE_AFTER_MS = 600_000

_HOUR_KEYS = ["feed_id", "hour_start"]

# Each line maps to one bit of a 64-bit word. Setting a bit is idempotent, so replays need no deduplication.
_WORD_INDEX_EXPR = "shiftright(seq, 6) AS word"
_BIT_MASK_EXPR = "shiftleft(1L, int(seq & 63))"


class FeedActivity:
    """Maintains exact hourly line counts per feed, regardless of late or duplicate arrivals.

    State is stored as one row per 64 lines, with bitmaps of the seen and late lines. Spark's state
    store is not used: each micro-batch merges its bitmap words with the matching stored words.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._words = KeyedTable(
            warehouse, "feed_activity_words", [*_HOUR_KEYS, "word"]
        )

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_stream(
            lines.drop("line"),
            self._warehouse,
            "feed_activity",
            self.store,
            trigger_interval,
        )

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of lines into the stored bitmaps."""
        sent_micros = "unix_micros(coalesce(sent_at, received_at))"
        line_delays = lines.selectExpr(
            "feed_id",
            f"timestamp_micros({sent_micros} - pmod({sent_micros}, 3600000000)) AS hour_start",
            _WORD_INDEX_EXPR,
            f"{_BIT_MASK_EXPR} AS bit",
            f"greatest(unix_micros(received_at) - {sent_micros}, 0) div 1000 AS delay_ms",
        )
        late_expr = f"if(delay_ms > {LATE_AFTER_MS}, bit, 0) AS late"
        bitmaps = _merge_bitmap_words(
            line_delays.selectExpr(
                *_HOUR_KEYS,
                "word",
                "bit AS seen",
                late_expr,
                "delay_ms AS max_delay_ms",
            )
        )
        if self._words.version() is not None:
            bitmaps = checkpoint(bitmaps)
            stored_bitmaps = self._words.read(
                matching=broadcast_if_small(bitmaps.select(*_HOUR_KEYS, "word"))
            )
            bitmaps = _merge_bitmap_words(bitmaps.unionByName(stored_bitmaps))
        self._words.upsert(bitmaps, batch_id)

    def hours(self) -> DataFrame:
        """Return the line count, late line count and maximum delay per feed and UTC hour of send time."""
        return (
            self._words.publish()
            .groupBy(*_HOUR_KEYS)
            .agg(
                F.sum(F.bit_count("seen")).alias("line_count"),
                F.sum(F.bit_count("late")).alias("late_lines"),
                F.max("max_delay_ms").alias("max_delay_ms"),
            )
        )


class FeedGaps:
    """Tracks the missing ``seq`` ranges of each feed.

    State holds the contiguous ranges received so far, so it grows with the number of gaps, not lines.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._received = KeyedTable(warehouse, "feed_received_ranges", ["feed_id"])
        self.table = KeyedTable(warehouse, "feed_gaps", ["feed_id"])

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_stream(
            lines.select("feed_id", "seq"),
            self._warehouse,
            "feed_gaps",
            self.store,
            trigger_interval,
        )

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the received ranges and recompute the gaps of the affected feeds."""
        ranges = checkpoint(_received_ranges(lines))
        if self._received.version() is not None:
            feeds = broadcast_if_small(ranges.select("feed_id").distinct())
            all_ranges = ranges.unionByName(self._received.read(matching=feeds))
            ranges = checkpoint(
                all_ranges.groupBy("feed_id", "first_seq").agg(
                    F.max("last_seq").alias("last_seq")
                )
            )

        feeds = OrderedGroups.measure(ranges, ["feed_id"], "first_seq")
        ranges = feeds.running(ranges, reached=max_before(F.col("last_seq"))).fillna(
            -1, ["reached"]
        )
        range_start = F.expr(
            "if(first_seq - 1 > reached OR first_seq = 0, struct(first_seq, reached), NULL)"
        )
        ranges = feeds.running(
            feeds.store_if_split(ranges),
            opening=last_non_null(range_start, inclusive=True),
        )
        merged = checkpoint(
            ranges.groupBy("feed_id", "opening").agg(
                F.max("last_seq").alias("last_seq")
            )
        )
        merged = merged.select("feed_id", "opening.*", "last_seq")
        gaps = merged.filter("first_seq > 0").selectExpr(
            "feed_id",
            "reached + 1 AS first_missing",
            "first_seq - 1 AS last_missing",
            "first_seq - 1 - reached AS missing_lines",
        )
        upserts = [
            partial(self._received.upsert, merged.drop("reached"), batch_id),
            partial(
                self.table.upsert, gaps, batch_id, cleared=merged.filter("reached = -1")
            ),
        ]
        run_concurrently(lines.sparkSession, upserts)


def _merge_bitmap_words(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_HOUR_KEYS, "word").agg(
        F.bit_or("seen").alias("seen"),
        F.bit_or("late").alias("late"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )


def _received_ranges(lines: DataFrame) -> DataFrame:
    """Collapse lines into contiguous ``seq`` ranges per bitmap word, so that only the bitmaps are shuffled."""
    bitmaps = (
        lines.filter("seq >= 0")
        .groupBy("feed_id", F.expr(_WORD_INDEX_EXPR))
        .agg(F.expr(f"bit_or({_BIT_MASK_EXPR}) AS seen"))
    )

    def bit_positions_expr(mask: str) -> str:
        return f"filter(sequence(0, 63), place -> getbit({mask}, place) = 1)"

    bounds = bitmaps.selectExpr(
        "feed_id",
        "word",
        f"{bit_positions_expr('seen & ~shiftleft(seen, 1)')} AS low",
        f"{bit_positions_expr('seen & ~shiftrightunsigned(seen, 1)')} AS high",
    )
    ranges = bounds.selectExpr("feed_id", "word", "inline(arrays_zip(low, high))")
    return ranges.selectExpr(
        "feed_id", "word * 64 + low AS first_seq", "word * 64 + high AS last_seq"
    )
