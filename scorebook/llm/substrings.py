"""Remove passages duplicated from an earlier document, using a suffix tree partitioned by prefix.

As in Mansour et al. (2011), suffixes are counted by prefix, and each prefix is extended until its
subtree fits in memory. Subtrees are grouped and built independently, each from its own words, by
:mod:`scorebook.llm.suffix_tree`. A branch that occurs in only one document has no duplicates and
is never built, so text that is unique in the corpus is not sent to any tree.

A very frequent passage overflows a subtree even at the longest prefix. In that case the prefix is
extended to a full window, keyed by a 128-bit digest. Each subtree is then a single node, and a task sends
it only the first of its documents containing that window; later ones are already known duplicates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.arrays import (
    mix64,
    numpy_columns,
    lengths_to_segment_ids,
    concat_ranges,
)
from scorebook.llm.partitioning import get_shuffle_partitions
from scorebook.llm.suffix_tree import AnchorSelector, find_repeat_extents
from scorebook.llm.words import Words, is_space, iter_text_slices
from scorebook.operators.joins import broadcast_if_small, materialize_lookup_table
from scorebook.storage import scratch_scope, scratch_table

WINDOW_WORDS = 50

# The text hash distinguishes rows that share an id.
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_SPAN_SCHEMA = "doc_id bigint, text_hash int, start bigint, end bigint"
_LEAF_SCHEMA = (
    "doc_id bigint, text_hash int, position bigint, start bigint, end bigint, "
    "group bigint, excerpt binary, digest binary"
)
_OVERFLOW_GROUP = -1
_SUBTREES_PER_GROUP = 8
_MAX_CACHED_WINDOWS = 1 << 19


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, subtree_leaves: int = 2048
) -> DataFrame:
    """Return each ``doc_id``'s maximal repeated spans as zero-based word offsets ``start`` and ``end`` (exclusive).

    A word is repeated if it is part of ``window`` consecutive words that also occur in a document with a
    smaller id. Words are compared exactly, ignoring the whitespace between them. Repeats within a
    document, or among rows that share an id, do not count; ``text_hash`` distinguishes such rows.
    Rows with a null id or text are ignored. Each subtree has at most ``subtree_leaves`` leaves.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    selector = AnchorSelector(window)
    texts = docs.select(*_row_key(), F.col("text").cast("binary")).dropna()
    with scratch_scope(docs.sparkSession) as persist_result:
        anchors, num_groups = _find_shared_anchors(texts, selector, subtree_leaves)
        grouped = _build_leaves(texts, anchors, window, num_groups).groupBy("group")
        return persist_result(
            _merge_spans(
                grouped.applyInArrow(
                    lambda leaves: _find_spans_in_group(leaves, selector), _SPAN_SCHEMA
                )
            )
        )


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, subtree_leaves: int = 2048
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, and add or overwrite ``n_removed``.

    All rows and all other columns are preserved, as is the whitespace between the remaining words.
    A fully duplicated text becomes empty, and a null text stays null.
    """
    grouped_spans = find_repeated_spans(docs, window, subtree_leaves).groupBy(
        *_ROW_KEY_COLUMNS
    )
    span_bounds = grouped_spans.agg(
        F.flatten(F.sort_array(F.collect_list(F.array("start", "end")))).alias("cuts"),
        F.sum(F.expr("end - start")).alias("n_removed"),
    )
    docs_with_spans = docs.select(F.struct("*").alias("document"), *_row_key()).join(
        broadcast_if_small(span_bounds), _ROW_KEY_COLUMNS, "left"
    )
    text = F.col("document.text")
    document = F.col("document").withField(
        "text", F.coalesce(_remove_word_spans(text, F.col("cuts")), text)
    )
    document = document.withField("n_removed", F.coalesce("n_removed", F.lit(0)))
    return docs_with_spans.select(F.inline(F.array(document)))


def _row_key() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.hash("text").alias("text_hash")]


def _find_shared_anchors(
    texts: DataFrame, selector: AnchorSelector, subtree_leaves: int
) -> tuple[DataFrame, int]:
    """Return the anchors whose seed occurs in multiple documents, each with its ``group``, and the group count."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            chunk_anchors = selector.anchors(Words.of(chunk["text"]))
            keys = chunk.select(_ROW_KEY_COLUMNS).take(chunk_anchors.text)
            yield pa.record_batch(
                [*keys.columns, *chunk_anchors[1:]],
                [*_ROW_KEY_COLUMNS, *chunk_anchors._fields[1:]],
            )

    with scratch_scope(texts.sparkSession) as persist_result:
        schema = "doc_id bigint, text_hash int, position bigint, before bigint, after bigint, path bigint"
        anchors = scratch_table(texts.mapInArrow(extract_anchors, schema))
        seeds = anchors.groupBy("path").agg(
            F.count("*").alias("leaves"), F.expr("min(doc_id) < max(doc_id) AS shared")
        )
        seeds = scratch_table(seeds.filter("shared").drop("shared"))
        required_groups = (seeds.agg(F.sum("leaves")).first()[0] or 0) / (
            _SUBTREES_PER_GROUP * subtree_leaves
        )
        num_groups = max(
            math.ceil(required_groups), 4 * get_shuffle_partitions(texts.sparkSession)
        )
        seed_groups = materialize_lookup_table(
            _assign_seed_groups(seeds, selector, subtree_leaves, num_groups)
        )
        return (
            persist_result(anchors.join(seed_groups, "path").drop("path")),
            num_groups,
        )


def _assign_seed_groups(
    seeds: DataFrame, selector: AnchorSelector, subtree_leaves: int, num_groups: int
) -> DataFrame:
    """Assign each seed a ``group`` by its shortest prefix with at most ``subtree_leaves`` leaves.

    Seeds with no such prefix go to the overflow group.
    """
    prefix_array = F.array(
        *(F.shiftrightunsigned("path", shift) for shift in selector.prefix_shifts)
    )
    prefixes = seeds.select("*", F.posexplode(prefix_array).alias("level", "prefix"))
    overflow_flags = prefixes.groupBy("level", "prefix").agg(
        (F.sum("leaves") > subtree_leaves).alias("overflows")
    )
    flagged_prefixes = prefixes.join(
        materialize_lookup_table(overflow_flags.filter("overflows")),
        ["level", "prefix"],
        "left",
    )
    eligible_level = F.when(F.col("overflows").isNull(), F.col("level"))
    group = F.pmod(F.xxhash64("level", "prefix"), F.lit(num_groups))
    return flagged_prefixes.groupBy("path").agg(
        F.coalesce(F.min_by(group, eligible_level), F.lit(_OVERFLOW_GROUP)).alias(
            "group"
        )
    )


def _build_leaves(
    texts: DataFrame, anchors: DataFrame, window: int, num_groups: int
) -> DataFrame:
    """Join anchors to their texts and extract the leaves for each group.

    A leaf covers the words from ``start`` to ``end``. It has either an ``excerpt`` with an anchor at
    ``position``, or the ``digest`` of an overflow window, or neither if it is a known duplicate.
    """

    def extract_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_doc_by_digest: dict[bytes, int] = {}
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            words = Words.of(chunk["text"])
            text_indices = lengths_to_segment_ids(
                chunk["anchors"].value_lengths().to_numpy()
            )
            chunk_anchors = pa.RecordBatch.from_struct_array(chunk["anchors"].flatten())
            columns = [
                *chunk.select(_ROW_KEY_COLUMNS).take(text_indices).columns,
                *chunk_anchors.columns,
                words.first[text_indices],
            ]
            chunk_anchors = pa.record_batch(
                columns, [*_ROW_KEY_COLUMNS, *chunk_anchors.schema.names, "origin"]
            )
            is_overflow = chunk_anchors["group"].to_numpy() == _OVERFLOW_GROUP
            yield _build_excerpt_leaves(words, chunk_anchors.filter(~is_overflow))
            if is_overflow.any():
                yield _build_window_leaves(
                    words,
                    chunk_anchors.filter(is_overflow),
                    window,
                    num_groups,
                    first_doc_by_digest,
                )

    anchors_by_text = anchors.repartition(*_ROW_KEY_COLUMNS).groupBy(*_ROW_KEY_COLUMNS)
    anchors_by_text = anchors_by_text.agg(
        F.collect_set(F.struct("position", "before", "after", "group")).alias("anchors")
    )
    return (
        texts.join(anchors_by_text, _ROW_KEY_COLUMNS)
        .sortWithinPartitions(*_ROW_KEY_COLUMNS)
        .mapInArrow(extract_leaves, _LEAF_SCHEMA)
    )


def _build_excerpt_leaves(words: Words, anchors: pa.RecordBatch) -> pa.RecordBatch:
    text_offsets, position, before, after = numpy_columns(
        anchors, "origin", "position", "before", "after"
    )
    start, end = position - before, position + after
    excerpts = pa.array(
        words.phrases(text_offsets + start, text_offsets + end), pa.binary()
    )
    return _build_leaf_batch(
        anchors,
        start,
        end,
        anchors["group"],
        excerpts,
        pa.nulls(len(anchors), pa.binary()),
    )


def _build_window_leaves(
    words: Words,
    anchors: pa.RecordBatch,
    window: int,
    num_groups: int,
    first_doc_by_digest: dict[bytes, int],
) -> pa.RecordBatch:
    """Hash the windows of overflow anchors, marking those this task saw in an earlier document as duplicates.

    Overlapping windows of a text are merged into one leaf if they are all known duplicates or share a digest.
    """
    doc_ids, text_offsets, position, before, after = numpy_columns(
        anchors, "doc_id", "origin", "position", "before", "after"
    )
    window_counts = before + after - window + 1
    anchor_indices = lengths_to_segment_ids(window_counts)
    start = concat_ranges(position - before, window_counts)
    window_offsets = text_offsets[anchor_indices] + start
    doc_ids = doc_ids[anchor_indices]
    digests = list(
        map(
            xxhash.xxh3_128_digest,
            words.phrases(window_offsets, window_offsets + window),
        )
    )
    if len(first_doc_by_digest) > _MAX_CACHED_WINDOWS:
        first_doc_by_digest.clear()
    is_duplicate = doc_ids > np.fromiter(
        map(first_doc_by_digest.setdefault, digests, doc_ids.tolist()), np.int64
    )
    masked_digests = pa.array(digests, pa.binary(), mask=is_duplicate)
    node_ids = masked_digests.dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.lexsort((window_offsets, node_ids))
    is_boundary = (
        (np.diff(node_ids[order]) != 0)
        | (np.diff(text_offsets[anchor_indices[order]]) != 0)
        | (np.diff(window_offsets[order]) > window)
    )
    first = order[np.append(True, is_boundary)]
    last = order[np.append(is_boundary, True)]
    digest_keys = np.frombuffer(b"".join(digests[row] for row in first), np.uint64)[::2]
    group_ids = (
        np.where(
            is_duplicate[first], mix64(doc_ids[first].view(np.uint64)), digest_keys
        )
        % num_groups
    ).view(np.int64)
    payload_columns = pa.nulls(len(first), pa.binary()), masked_digests.take(first)
    return _build_leaf_batch(
        anchors.take(anchor_indices[first]),
        start[first],
        start[last] + window,
        group_ids,
        *payload_columns
    )


def _build_leaf_batch(
    anchors: pa.RecordBatch, *columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    keys = anchors.select([*_ROW_KEY_COLUMNS, "position"])
    return pa.record_batch(
        [*keys.columns, *columns],
        [*keys.schema.names, "start", "end", "group", "excerpt", "digest"],
    )


def _find_spans_in_group(leaves: pa.Table, selector: AnchorSelector) -> pa.Table:
    """Build a group's subtrees and return the spans of its leaves that also occur in an earlier document."""
    leaves = leaves.sort_by("doc_id").combine_chunks().to_batches()[0]
    column_names = [*_ROW_KEY_COLUMNS, "start", "end"]
    suffixes = leaves.filter(leaves["excerpt"].is_valid())
    windows = leaves.filter(leaves["excerpt"].is_null())
    doc_ids, start, position = numpy_columns(suffixes, "doc_id", "start", "position")
    left, right = find_repeat_extents(
        Words.of(suffixes["excerpt"]), position - start, doc_ids, selector
    )
    suffix_spans = pa.record_batch(
        [*suffixes.select(_ROW_KEY_COLUMNS).columns, position - left, position + right],
        column_names,
    )

    doc_ids = windows["doc_id"].to_numpy()
    node_ids = windows["digest"].dictionary_encode().indices.fill_null(-1).to_numpy()
    _, first_indices, inverse = np.unique(
        node_ids, return_index=True, return_inverse=True
    )
    is_duplicate = (node_ids < 0) | (doc_ids > doc_ids[first_indices][inverse])
    window_spans = pa.record_batch(
        windows.select(column_names).columns, column_names
    ).filter(is_duplicate)
    return pa.Table.from_batches(
        [suffix_spans.filter(right > 0), window_spans]
    ).combine_chunks()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    runs = with_run_starts.select(
        *_ROW_KEY_COLUMNS, F.max("opens").over(window_spec).alias("start"), "end"
    )
    return runs.groupBy(*_ROW_KEY_COLUMNS, "start").agg(F.max("end").alias("end"))


def _remove_word_spans(text: Column, span_bounds: Column) -> Column:
    """Remove the word spans given by the alternating start and end offsets in ``span_bounds``.

    Returns null where ``span_bounds`` is null; those texts are never sent to the Python worker.
    """

    def remove_spans(content: bytes, word_bounds: list[int]) -> bytes:
        space_mask = is_space(np.frombuffer(b" " + content, np.uint8))
        word_starts = np.append(
            np.flatnonzero(space_mask[:-1] > space_mask[1:]), len(content)
        )
        byte_bounds = [0, *word_starts[word_bounds], len(content)]
        remaining = b"".join(
            content[start:end]
            for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
        )
        return remaining.rstrip() if byte_bounds[-2] == len(content) else remaining

    @F.arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, bounds_per_text: pa.Array) -> pa.Array:
        pairs = zip(contents, bounds_per_text.to_pylist())
        return pa.array(
            (
                bounds and remove_spans(content.as_py(), bounds)
                for content, bounds in pairs
            ),
            pa.binary(),
        )

    return remove_spans_udf(
        F.when(span_bounds.isNotNull(), text.cast("binary")), span_bounds
    ).cast("string")
