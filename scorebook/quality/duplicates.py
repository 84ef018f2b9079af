"""Detect duplicate games, whether logged under the same id or under different ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.layout import FIELDS, HEADER_TAG
from scorebook.operators.columns import filter_tag
from scorebook.operators.joins import broadcast_if_small, lookup
from scorebook.operators.ordered import OrderedGroups, last_non_null, sum_before
from scorebook.operators.similarity import SetIndex
from scorebook.storage import checkpoint

MIN_SIMILARITY = 0.7


class DeduplicationResult(NamedTuple):
    """The log with only each game's first block, the later blocks, and a report row per block of a duplicated game."""

    kept: DataFrame
    later_blocks: DataFrame
    report: DataFrame


def dedupe_game_blocks(log: DataFrame) -> DeduplicationResult:
    """Deduplicate blocks that share a game id, keeping the first, and report which are exact copies of it.

    ``log`` must be staged from lines, so that its record ids are contiguous in file and line
    order. Only the duplicated games are sorted and compared, field by field.
    """
    header_counts = filter_tag(log, HEADER_TAG).groupBy("game_id").count()
    dup_ids = broadcast_if_small(
        checkpoint(header_counts.filter("count > 1").select("game_id"))
    )
    records = checkpoint(log.join(dup_ids, "game_id", "left_semi"))
    is_header = F.col("event_type") == HEADER_TAG
    records = OrderedGroups.measure(records, ["game_id"], "record_id").running(
        records,
        copy_no=sum_before(is_header, inclusive=True),
        header_id=last_non_null(F.when(is_header, F.col("record_id")), inclusive=True),
    )
    records = checkpoint(
        records.selectExpr(
            *log.columns,
            "int(copy_no) AS copy_no",
            "record_id - header_id AS place_in_block"
        )
    )
    first_blocks = records.filter("copy_no = 1")
    deduped = (
        log.join(dup_ids, "game_id", "left_anti")
        .select(*log.columns)
        .union(first_blocks.select(*log.columns))
    )

    content = F.struct(*FIELDS)
    originals = first_blocks.select(
        "game_id", "place_in_block", content.alias("original")
    )
    block_stats = (
        lookup(records, originals, ["game_id", "place_in_block"])
        .groupBy("game_id", "copy_no", "source_file")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count("*").alias("record_count"),
            F.bool_and(content.eqNullSafe(F.col("original"))).alias("all_match"),
        )
    )
    first_block_sizes = first_blocks.groupBy("game_id").agg(
        F.count("*").alias("first_size")
    )
    report = lookup(block_stats, first_block_sizes, "game_id").selectExpr(
        "* EXCEPT (all_match, first_size)",
        "all_match AND record_count = first_size AS same_as_first",
    )
    return DeduplicationResult(
        deduped, records.filter("copy_no > 1").drop("place_in_block"), report
    )


def find_near_duplicate_games(
    log: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the pairs of games whose sets of plays are similar enough to make them likely duplicates."""
    return (
        _build_play_set_index(log, min_similarity)
        .similar_pairs()
        .toDF("game_id_a", "game_id_b", "similarity")
    )


def group_duplicate_games(
    log: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Cluster near-duplicate games, and map each one to a canonical id, the smallest in its cluster.

    Unlike the pairwise output, this stays small when a game has very many duplicates.
    """
    return (
        _build_play_set_index(log, min_similarity)
        .clusters()
        .toDF("game_id", "keep_game_id", "group_size")
    )


def _build_play_set_index(log: DataFrame, min_similarity: float) -> SetIndex:
    play_json = F.to_json(F.array(*FIELDS[1:]))
    return SetIndex(
        filter_tag(log, "play").select("game_id", play_json), min_similarity
    )
