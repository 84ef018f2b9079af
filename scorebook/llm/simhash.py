"""Find near-duplicate documents using SimHash fingerprints (Charikar, 2002) and vantage-point trees."""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import lengths_to_segment_ids, concat_ranges
from scorebook.llm.partitioning import (
    TILE_KEYS,
    SpanningForest,
    bounded_sample,
    replicate_to_tiles,
)
from scorebook.llm.vantage import ShardTree, find_close_pairs, build_tree_metrics
from scorebook.llm.words import Words, iter_text_slices
from scorebook.operators.graph import connected_components
from scorebook.operators.joins import broadcast_if_small, lookup
from scorebook.storage import scratch_scope, scratch_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SAMPLE_PER_SHARD = 32
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the 64-bit SimHash ``fingerprint`` of its full ``text``.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words, including duplicates, is joined by
    spaces and hashed with XXH64; a shorter text is one shingle. A bit is set if it is set in more than half
    of the hashes, so a text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _text_fingerprints(batch["text"], shingle_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_trees: int = 3,
    shard_rows: int = 8192,
    block_rows: int = 1 << 20,
    max_sample_size: int = 1 << 19,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all pairs within ``max_distance``.

    The upper tree levels are fitted on at most ``max_sample_size`` fingerprints, targeting ``shard_rows``
    rows per shard; this affects only load balancing. Shards larger than ``block_rows`` are split into tiles.
    """
    count = distinct_fingerprints.count()
    metrics = build_tree_metrics(max_distance, num_trees)
    sample_size = min(
        math.ceil(_SAMPLE_PER_SHARD * count / shard_rows), max_sample_size
    )
    sample = _fingerprints_as_uint64(
        bounded_sample(
            distinct_fingerprints, "fingerprint", sample_size, count
        ).toArrow()
    )
    shard_trees = [
        ShardTree.fit(sample, tree_metrics, _SAMPLE_PER_SHARD)
        for tree_metrics in metrics
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_index, shard_tree in enumerate(shard_trees):
                for points, leaf, is_resident in shard_tree.route(
                    _fingerprints_as_uint64(batch)
                ):
                    shard = leaf * len(shard_trees) + tree_index
                    yield pa.record_batch(
                        {
                            "shard": shard,
                            "fingerprint": points.view(np.int64),
                            "resident": is_resident,
                        }
                    )

    def search_tile(tile: pa.Table) -> pa.Table:
        points = _fingerprints_as_uint64(tile)
        forest = SpanningForest(len(tile))
        tree_metrics = metrics[tile["shard"][0].as_py() % len(metrics)]
        for left, right in find_close_pairs(
            points, tile["resident"].to_numpy(), tree_metrics, max_distance
        ):
            forest.link(left, right)
        signed = points.view(np.int64)
        return pa.table({"fingerprint": signed, "other": signed[forest.roots]}).filter(
            signed != signed[forest.roots]
        )

    sharded = distinct_fingerprints.select("fingerprint").mapInArrow(
        route_to_shards, "shard bigint, fingerprint bigint, resident boolean"
    )
    tiles = replicate_to_tiles(sharded, "shard", "fingerprint", block_rows).groupBy(
        "shard", *TILE_KEYS
    )
    return tiles.applyInArrow(search_tile, "fingerprint bigint, other bigint")


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints (see :func:`compute_fingerprints`) differ in at most
    ``max_distance`` bits. The search is exact and runs on distinct fingerprints. Duplicate rows are preserved,
    and ``component_id`` is null only if every id in the component is null. Other columns are ignored, and
    empty input gives an empty result.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        fingerprints = scratch_table(compute_fingerprints(docs, shingle_words))
        distinct_fingerprints = scratch_table(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        components = connected_components(
            find_hamming_edges(distinct_fingerprints, max_distance)
        ).toDF("fingerprint", "component")
        min_ids = (
            components.join(distinct_fingerprints, "fingerprint")
            .groupBy("component")
            .agg(F.min("first_id").alias("group_id"))
        )
        component_ids = distinct_fingerprints.join(
            lookup(components, min_ids, "component"), "fingerprint", "left"
        )
        component_ids = component_ids.select(
            "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
        )
        return persist_result(
            lookup(fingerprints, component_ids, "fingerprint").select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`group_by_simhash` component, with all its columns.

    Rows that share a retained id are deduplicated deterministically, and the row kept is never a
    near-duplicate of an earlier document. Rows with a null id cannot be distinguished, so all are kept.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        grouped_by_id = group_by_simhash(docs, shingle_words, max_distance).groupBy(
            "doc_id"
        )
        canonical_fingerprint = F.expr(
            "min(fingerprint) FILTER (WHERE doc_id = component_id) AS fingerprint"
        )
        id_summary = grouped_by_id.agg(
            canonical_fingerprint, F.expr("count(*) > 1 AS repeated")
        )
        duplicate_ids = persist_result(
            id_summary.filter("repeated OR fingerprint IS NULL").drop("repeated")
        )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    ids_to_deduplicate = duplicate_ids.filter("fingerprint IS NOT NULL")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        _deduplicate_selected_docs(docs, ids_to_deduplicate, shingle_words)
    )


def _deduplicate_selected_docs(
    docs: DataFrame, selected_keys: DataFrame, shingle_words: int
) -> DataFrame:
    """For each selected ``doc_id`` and ``fingerprint``, return the matching row whose JSON sorts first."""

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_text_fingerprints(texts, shingle_words))

    candidates = docs.join(selected_keys.select("doc_id"), "doc_id", "left_semi")
    candidates = candidates.select(
        "doc_id",
        fingerprint_udf("text").alias("fingerprint"),
        F.struct("*").alias("document"),
    )
    matches_by_id = candidates.join(
        selected_keys, ["doc_id", "fingerprint"], "left_semi"
    ).groupBy("doc_id")
    return matches_by_id.agg(
        F.min_by("document", F.to_json("document")).alias("document")
    ).select("document.*")


def _text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    chunks = [
        _simhash(Words.of(pc.ascii_lower(texts[row_slice])), shingle_words)
        for row_slice in iter_text_slices(texts)
    ]
    return np.concatenate(chunks)


def _simhash(words: Words, shingle_words: int) -> np.ndarray:
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_lengths + 1, 0)
    starts = concat_ranges(words.first[:-1], shingle_counts)
    shingles = words.phrases(
        starts, starts + np.repeat(shingle_lengths, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(starts)
    )
    # Counting byte values per text, then bits per byte value, takes 8 passes instead of 64.
    bin_offsets = lengths_to_segment_ids(shingle_counts) * 256
    bit_counts = [
        np.bincount(
            bin_offsets + byte_values, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ _BYTE_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _fingerprints_as_uint64(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
