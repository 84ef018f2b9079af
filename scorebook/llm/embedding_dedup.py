"""Group near-duplicate embeddings by cosine similarity.

1. Deduplicate identical vectors, keeping a count of copies.
2. Bucket vectors with banded random-hyperplane LSH to avoid a quadratic all-pairs comparison.
   Only their binary codes, correction factors and sketches are shuffled.
3. Within each bucket, prune a pair if the upper confidence bound of its estimated cosine similarity
   is below the threshold.
4. Fetch full vectors only for the remaining candidate pairs, and verify those in double precision.

Skewed buckets are split into tiles. Each task emits link counts and a spanning forest instead of all its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import binary_as_rows, numpy_columns, rows_as_binary
from scorebook.llm.binary_codes import Quantiser, sketch
from scorebook.llm.partitioning import TILE_KEYS, SpanningForest, replicate_to_tiles
from scorebook.llm.vectors import (
    as_matrix,
    deduplicate_embeddings,
    iter_row_slices,
    normalise_rows,
)
from scorebook.operators.graph import connected_components
from scorebook.operators.joins import lookup
from scorebook.storage import scratch_scope, scratch_table

_CODE_COLUMNS = ("code", "factor", "sketch", "step")
_PLACEMENT_COLUMNS = ("node", "bucket", *TILE_KEYS, "block")
_MIN_BAND_BITS = 4


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-5,
    bucket_rows: int = 512,
    block_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each ``vec_id``.

    Two vectors are linked if their cosine similarity is at least ``threshold``. There are no false
    positives. Regardless of table size, a pair at the threshold is missed with probability at most
    ``miss_rate``, and more similar pairs less often. Identical vectors are always linked, except that
    zero and invalid vectors never link to anything.

    Short vectors are zero-padded, null ids are dropped and duplicate ids count once, as in
    :func:`~scorebook.llm.vectors.deduplicate_embeddings`. Other columns are ignored, and empty input returns
    an empty result. Buckets target ``bucket_rows`` vectors and are tiled when they exceed ``block_rows``.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    with scratch_scope(embeddings.sparkSession) as persist_result:
        digest = F.when(
            F.exists("embedding", lambda x: x != 0),
            F.unhex(F.sha2(F.to_json("embedding"), 256)),
        )
        hashed = scratch_table(
            deduplicate_embeddings(embeddings).withColumn("digest", digest)
        )
        unique_vectors = hashed.filter("digest IS NOT NULL").groupBy("digest")
        unique_vectors = scratch_table(
            unique_vectors.agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        count, dim = unique_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        search = _LinkSearch.sized(
            max(count, 1) / bucket_rows, dim or 1, threshold, miss_rate, seed
        )
        links = scratch_table(
            _find_similarity_links(unique_vectors.drop("digest"), search, block_rows)
        )
        components = connected_components(
            links.filter("node != root").select("node", "root")
        )
        digest_groups = (
            unique_vectors.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(components, "node", "left")
            .selectExpr(
                "digest",
                "coalesce(links, 0) + copies - 1 AS links",
                "coalesce(component, node) AS component",
            )
        )
        grouped = lookup(hashed, digest_groups, "digest").selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        return persist_result(grouped).withColumn(
            "kept", F.expr("vec_id = component_id")
        )


def _find_similarity_links(
    unique_vectors: DataFrame, search: "_LinkSearch", block_rows: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its tile-local ``links`` count and spanning tree ``root``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                search.encode(batch[chunk])
                for chunk in iter_row_slices(len(batch), max(search.planes.shape))
            )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        batch = _sort_tile(tile)
        return pa.Table.from_batches(
            [batch.select(_PLACEMENT_COLUMNS).filter(search.undecided(batch))]
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return search.exact_links(_sort_tile(tile))

    code_schema = (
        "code binary, factor float, sketch binary, step float, buckets array<bigint>"
    )
    encoded = scratch_table(
        unique_vectors.mapInArrow(
            encode_batches, f"{unique_vectors.schema.toDDL()}, {code_schema}"
        )
    )
    tiles = replicate_to_tiles(
        encoded.select("node", *_CODE_COLUMNS, F.explode("buckets").alias("bucket")),
        "bucket",
        "node",
        block_rows,
    )
    candidates = tiles.groupBy("bucket", *TILE_KEYS).applyInArrow(
        filter_candidates, tiles.select(*_PLACEMENT_COLUMNS).schema
    )
    candidate_tiles = candidates.join(encoded, "node").groupBy("bucket", *TILE_KEYS)
    return candidate_tiles.applyInArrow(
        verify_candidates, "node bigint, links bigint, root bigint"
    )


def _sort_tile(tile: pa.Table) -> pa.RecordBatch:
    return (
        tile.sort_by([("block", "ascending"), ("node", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )


@dataclass(frozen=True)
class _LinkSearch:
    """LSH hyperplanes and quantiser for one run. The miss rate is split evenly between banding and pruning."""

    quantiser: Quantiser
    planes: np.ndarray
    bands: int
    threshold: float
    miss_rate: float

    @classmethod
    def sized(
        cls, num_buckets: float, dim: int, threshold: float, miss_rate: float, seed: int
    ) -> "_LinkSearch":
        band_bits = max(_MIN_BAND_BITS, math.ceil(math.log2(num_buckets)))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** band_bits
        bands = math.ceil(math.log(miss_rate / 2) / math.log1p(-collision_prob))
        rng = np.random.default_rng(seed)
        planes = rng.standard_normal((dim, bands * band_bits), np.float32)
        return cls(Quantiser.draw(dim, rng), planes, bands, threshold, miss_rate)

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = self._units(batch)
        (codes, factors), (sketches, scales) = self.quantiser.encode(
            unit_vectors
        ), sketch(unit_vectors, batch["node"].to_numpy())
        signs = (unit_vectors @ self.planes > 0).reshape(len(batch), self.bands, -1)
        buckets = signs @ (1 << np.arange(signs.shape[2])) * self.bands + np.arange(
            self.bands
        )
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), self.bands
        ).cast(pa.list_(pa.int64()))
        columns = [
            *batch.columns,
            rows_as_binary(codes),
            factors,
            rows_as_binary(sketches),
            scales,
            bucket_lists,
        ]
        return pa.record_batch(
            columns, [*batch.schema.names, *_CODE_COLUMNS, "buckets"]
        )

    def undecided(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the tile's rows that belong to at least one candidate pair after pruning."""
        is_candidate = np.zeros(len(batch), bool)
        for left, right, _ in self._possible_pairs(batch):
            is_candidate[left] = is_candidate[right] = True
        return is_candidate

    def exact_links(self, batch: pa.RecordBatch) -> pa.Table:
        """Verify a tile's candidate pairs. Each pair is counted only in the first band where it shares a bucket."""
        nodes, copies = numpy_columns(batch, "node", "copies")
        unit_vectors = self._units(batch)
        band = batch["bucket"][0].as_py() % self.bands
        earlier_bands = as_matrix(batch["buckets"], self.bands, np.int64).T[:band]
        link_counts = np.zeros(len(batch), np.int64)
        forest = SpanningForest(len(batch))
        for left, right, pair_mask in self._possible_pairs(batch):
            for buckets in earlier_bands:
                pair_mask &= buckets[left, None] != buckets[right]
            left, right, pair_mask = _compact_pair_matrix(left, right, pair_mask)
            pair_mask &= unit_vectors[left] @ unit_vectors[right].T >= self.threshold
            link_counts[left] += pair_mask @ copies[right]
            link_counts[right] += copies[left] @ pair_mask
            row_idx, col_idx = np.nonzero(pair_mask)
            forest.link(left[row_idx], right[col_idx])
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[forest.roots]}
        ).filter(link_counts > 0)

    def _possible_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield left indices, right indices and a mask of the pairs whose cosine upper bound meets the threshold."""
        blocks, factors, scales = numpy_columns(batch, "block", "factor", "step")
        left, right = (
            np.flatnonzero(blocks == batch[name][0].as_py()) for name in TILE_KEYS
        )
        estimators = self.quantiser.estimators(
            binary_as_rows(batch["code"], np.uint8)[left], factors[left]
        )
        sketches = (binary_as_rows(batch["sketch"], np.int8) * scales[:, None])[right]
        margins = self.quantiser.margins(
            factors[left], scales.max(), self.threshold, self.miss_rate / 2
        )
        for chunk in iter_row_slices(len(left), len(right)):
            is_candidate = (
                estimators[chunk] @ sketches.T >= self.threshold - margins[chunk, None]
            )
            yield _compact_pair_matrix(
                left[chunk], right, is_candidate & (left[chunk, None] < right)
            )

    def _units(self, batch: pa.RecordBatch) -> np.ndarray:
        return normalise_rows(as_matrix(batch["embedding"], len(self.planes)))


def _compact_pair_matrix(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the all-false rows and columns of a pair mask, along with their indices."""
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    return left[row_mask], right[col_mask], pair_mask[np.ix_(row_mask, col_mask)]
