"""Pack documents into training sequences so that similar documents are adjacent.

Each document's tokens are feature-hashed into a vector, projected to a few dimensions and mapped to a
Hilbert curve key. Documents are range-sorted by that key and concatenated, and the token stream is
split into sequences. Every sequence except the last is full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import binary_array, binary_parts, lengths_to_segment_ids
from scorebook.llm.hilbert import hilbert_keys
from scorebook.llm.partitioning import with_group_offsets
from scorebook.llm.tokens import TextEncoder
from scorebook.llm.vectors import normalise_rows
from scorebook.llm.words import iter_text_slices
from scorebook.operators.joins import broadcast_if_small
from scorebook.operators.numbering import with_offsets
from scorebook.storage import scratch_scope, scratch_table

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class CurveSettings:
    """Hilbert key settings: ``2 ** hash_bits`` hashed token counts, projected to ``dimensions`` axes of ``axis_bits`` bits."""

    hash_bits: int = 10
    dimensions: int = 6
    axis_bits: int = 10
    seed: int = 0

    def keys(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each document's Hilbert key from concatenated token ids and per-document lengths."""
        num_features = 1 << self.hash_bits
        bin_ids = lengths_to_segment_ids(lengths) * num_features + (
            token_ids * np.uint32(0x9E3779B1) >> (32 - self.hash_bits)
        )
        vectors = normalise_rows(
            np.sqrt(
                np.bincount(bin_ids, minlength=len(lengths) * num_features).reshape(
                    -1, num_features
                )
            )
        )
        projected = vectors @ np.random.default_rng(self.seed).standard_normal(
            (num_features, self.dimensions)
        )
        # Projections are roughly standard normal, so this logistic approximation of the normal CDF makes them near uniform.
        uniform = 1 / (1 + np.exp(-1.7 * projected))
        return hilbert_keys(
            np.rint(uniform * ((1 << self.axis_bits) - 1)), self.axis_bits
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = 2048,
    curve: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into pieces that fill consecutive sequences.

    Each piece has its document's ``doc_id``, ``doc_tokens`` and ``curve_key``, its ``start`` and ``length``
    in the document, its ``sequence_id`` and ``offset`` in that sequence, and ``token_ids`` as little-endian
    uint32 values. Null or empty text produces only ``end_id``. Ties on the key are broken by ``doc_id``.

    Rows with the same ``doc_id``, such as the epochs of a mixture, get a zero-based ``copy`` index. Rows
    are sorted by ``copy`` before ``curve_key`` to avoid packing a document next to itself. Null ids are
    packed normally, as copy 0. Other columns are ignored, and empty input returns an empty result.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = np.dtype(
        "<u2"
        if max(TextEncoder(tokenizer_json).id_limit - 1, end_id) < 1 << 16
        else "<u4"
    )
    # Materialise the generated row id so that it stays stable across downstream reads.
    identity_cols = {
        "row_no": F.monotonically_increasing_id(),
        "content": F.xxhash64("ids"),
    }
    tokenised = scratch_table(
        _tokenise_documents(docs, tokenizer_json, end_id, id_type, curve).withColumns(
            identity_cols
        )
    )
    with_positions = tokenised.join(
        broadcast_if_small(_compute_stream_offsets(tokenised)), "row_no"
    )

    @F.arrow_udf("binary")
    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        data, offsets = binary_parts(ids)
        return binary_array(
            data.view(id_type).astype("<u4"), offsets // id_type.itemsize * 4
        ).cast(pa.binary())

    sequence_ids = F.expr(
        f"sequence(position div {sequence_tokens}, (position + doc_tokens - 1) div {sequence_tokens})"
    )
    shift = F.col("sequence_id") * sequence_tokens - F.col("position")
    start = F.greatest(shift, F.lit(0))
    length = F.least(shift + sequence_tokens, "doc_tokens") - start
    ids = F.col("ids").substr(
        (start * id_type.itemsize + 1).cast("int"),
        (length * id_type.itemsize).cast("int"),
    )
    pieces = with_positions.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        "copy",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - shift).alias("offset"),
        "curve_key",
        # The explode forces slicing before rows are buffered for the Python UDF; otherwise whole documents are buffered.
        F.explode(F.array(ids)).alias("token_ids"),
    )
    return pieces.withColumn("token_ids", cast_to_uint32("token_ids"))


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_tokens
    )
    padded = F.rpad(
        concatenated,
        (4 * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        padded.alias("token_ids"),
    )


def _tokenise_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_type: np.dtype,
    curve: CurveSettings,
) -> DataFrame:
    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], _SLICE_BYTES)
        ):
            encoder = encoder or TextEncoder(tokenizer_json)
            ids, offsets = encoder.encode(rows["text"])
            lengths = np.diff(offsets)
            terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            binary_ids = binary_array(
                terminated_ids, (offsets + np.arange(len(offsets))) * id_type.itemsize
            ).cast(pa.binary())
            columns = [
                rows["doc_id"],
                curve.keys(ids, lengths),
                lengths + 1,
                binary_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "curve_key", "doc_tokens", "ids"])

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenise_batches,
        "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )


def _compute_stream_offsets(tokenised: DataFrame) -> DataFrame:
    """Compute ``copy`` and token stream ``position`` for each ``row_no``. Token ids are dropped before sorting."""
    with scratch_scope(tokenised.sparkSession) as persist_result:
        sizes = with_group_offsets(
            tokenised.drop("ids"), "doc_id", ["content", "row_no"], "copy"
        )
        order_cols = ["copy", "curve_key", "doc_id", "content", "row_no"]
        return persist_result(
            with_offsets(sizes, order_cols, "position", "doc_tokens").select(
                "row_no", "copy", "position"
            )
        )
