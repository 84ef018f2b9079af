"""Find similar sets with MinHash LSH, without comparing all pairs or collecting a set in one task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.graph import connected_components
from scorebook.operators.joins import lookup
from scorebook.storage import checkpoint

HASHES_PER_BAND = 5

# Maximum false negative rate for a pair exactly at the threshold. Determines the number of bands.
MISS_RATE = 0.003

# With more bands than this in one aggregate, the generated code is too large for the JVM to compile.
_BANDS_PER_AGGREGATE = 8

# Tile size for pairwise joins: a task pairs at most about this many members of a group with as many others.
_TILE = 256
_HASHED_TILE_EXPR = "pmod(xxhash64(id), tiles)"
_ALL_TILES_EXPR = "explode(sequence(0, tiles - 1))"


class SetIndex:
    """A Jaccard similarity index over sets given as rows of two columns, an id and an element.

    Identical sets are deduplicated first, so duplicates add no search cost. The distinct sets are
    bucketed by bands of MinHash values (Broder, 1997); sets that share a bucket are candidate pairs,
    and each pair's exact similarity is then computed. Elements are compared by 64-bit hashes.
    """

    def __init__(self, elements: DataFrame, threshold: float):
        if not 0 < threshold < 1:
            raise ValueError(
                f"threshold must lie strictly between 0 and 1, not {threshold}"
            )
        self._threshold = threshold
        hashed_elements = elements.toDF("id", "element").select(
            "id", F.xxhash64("element").alias("element")
        )
        self._elements = checkpoint(hashed_elements.distinct())
        fingerprint_expr = "struct(count(*) AS size, bit_xor(element) AS low, bit_xor(xxhash64(element)) AS high) AS content"
        sets = self._elements.groupBy("id").agg(F.expr(fingerprint_expr))
        groups = sets.groupBy("content").agg(
            F.min("id").alias("leader"), F.count("*").alias("copies")
        )
        self._sets = checkpoint(
            lookup(sets, groups, "content").select(
                "id", "leader", "copies", "content.size"
            )
        )

        buckets = checkpoint(self._min_hash_buckets())
        shared_buckets = buckets.groupBy("bucket").count().filter("count > 1")
        shared_buckets = shared_buckets.selectExpr(
            "bucket", f"ceil(count / {_TILE}) AS tiles"
        )
        self._buckets = checkpoint(lookup(buckets, shared_buckets, "bucket", "inner"))

    def similar_pairs(self) -> DataFrame:
        """Return pairs ``id_a`` < ``id_b`` with their exact ``similarity``. Identical sets are never missed.

        The output is quadratic in the number of duplicates of a set; that of :meth:`clusters` is not.
        """
        verified_pairs = self._verified(
            _find_candidate_pairs(self._buckets, self._buckets).filter("a.id < b.id")
        )
        self_pairs = self._sets.filter("id = leader AND copies > 1").selectExpr(
            "id AS a", "id AS b", "1D AS similarity"
        )
        pairs = verified_pairs.union(self_pairs).selectExpr("*", "a = b AS are_copies")
        for side in ("a", "b"):
            pairs = self._to_members(pairs, side)
        return pairs.filter("a < b OR NOT are_copies").selectExpr(
            "least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity"
        )

    def clusters(self) -> DataFrame:
        """Return each ``id`` that has a similar set, with the ``first_id`` and ``size`` of its connected component.

        Each set is first compared with one anchor per bucket, which links large groups of near-duplicates
        in linear time. Only sets left outside their bucket's dominant cluster are compared with all its members.
        """
        anchors = self._buckets.groupBy("bucket").agg(
            F.min(F.struct("id", "size")).alias("a")
        )
        anchor_pairs = (
            lookup(self._buckets, anchors, "bucket")
            .selectExpr("a", "struct(id, size) AS b")
            .filter("a != b")
        )
        duplicate_edges = self._sets.filter("id != leader").select("id", "leader")
        labels = checkpoint(
            connected_components(
                duplicate_edges.union(self._verified(anchor_pairs).select("a", "b"))
            )
        )

        labeled_sets = lookup(self._buckets, labels.toDF("id", "cluster"), "id")
        labeled_sets = checkpoint(
            labeled_sets.withColumn("cluster", F.coalesce("cluster", "id"))
        )
        cluster_counts = labeled_sets.groupBy("bucket", "cluster").count()
        dominant_clusters = cluster_counts.groupBy("bucket").agg(
            F.expr("max(struct(count, cluster)).cluster AS cluster")
        )
        outliers = checkpoint(
            lookup(labeled_sets, dominant_clusters, ["bucket", "cluster"], "left_anti")
        )
        if not outliers.isEmpty():
            cross_cluster_edges = self._verified(
                _find_candidate_pairs(outliers, labeled_sets).filter(
                    "a.cluster != b.cluster"
                )
            )
            labels = connected_components(
                labels.union(cross_cluster_edges.select("a", "b"))
            )
        components = labels.groupBy("component").agg(
            F.min("node").alias("first_id"), F.count("*").alias("size")
        )
        return lookup(labels, components, "component").selectExpr(
            "node AS id", "first_id", "size"
        )

    def _min_hash_buckets(self) -> DataFrame:
        """Assign the representative of each group of identical sets to one LSH bucket per band."""

        def build_band_hash_expr(band: int) -> str:
            seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
            return (
                "xxhash64("
                + ", ".join(f"min(xxhash64(element, {seed}))" for seed in seeds)
                + ")"
            )

        num_bands = math.log(MISS_RATE) / math.log1p(
            -(self._threshold**HASHES_PER_BAND)
        )
        num_salts = math.ceil(num_bands / _BANDS_PER_AGGREGATE)
        signatures = (
            self._elements.selectExpr("*", f"explode(sequence(1, {num_salts})) AS salt")
            .withColumn("element", F.xxhash64("salt", "element"))
            .groupBy("id", "salt")
            .agg(
                F.expr(
                    f"array({', '.join(map(build_band_hash_expr, range(_BANDS_PER_AGGREGATE)))}) AS buckets"
                )
            )
        )
        representatives = signatures.join(self._sets.filter("id = leader"), "id")
        return representatives.select(
            "id", "size", F.explode("buckets").alias("bucket")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compute the exact Jaccard similarity of sets ``a`` and ``b``, and keep the pairs that meet the threshold."""
        size_filtered = candidates.filter(
            F.least("a.size", "b.size") / F.greatest("a.size", "b.size")
            >= self._threshold
        )
        pairs = size_filtered.selectExpr(
            "a.id AS a", "b.id AS b", "a.size + b.size AS sizes"
        ).distinct()
        left_elements = self._elements.toDF("a", "element").join(pairs, "a")
        return (
            left_elements.join(
                self._elements.toDF("b", "element"), ["b", "element"], "left_semi"
            )
            .groupBy("a", "b", "sizes")
            .count()
            .selectExpr("a", "b", "count / (sizes - count) AS similarity")
            .filter(F.col("similarity") >= self._threshold)
        )

    def _to_members(self, pairs: DataFrame, side: str) -> DataFrame:
        """Expand the representative on one side of each pair to all sets identical to it, using a tiled join."""
        sets = self._sets.selectExpr(
            "id", f"leader AS {side}", f"ceil(copies / {_TILE}) AS tiles"
        )
        members = sets.selectExpr(side, f"{_HASHED_TILE_EXPR} AS tile", "id")
        tiled_pairs = pairs.join(sets.filter(f"id = {side}").drop("id"), side)
        tiled_pairs = tiled_pairs.selectExpr(
            "* EXCEPT (tiles)", f"{_ALL_TILES_EXPR} AS tile"
        )
        return (
            _join_with_fixed_partitions(tiled_pairs, members, [side, "tile"])
            .drop(side, "tile")
            .withColumnRenamed("id", side)
        )


def _find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair rows that share a bucket, as structs ``a`` and ``b``. Large buckets are tiled across tasks to avoid skew."""
    left_tiles = left.selectExpr(
        "bucket",
        "struct(*) AS a",
        f"{_HASHED_TILE_EXPR} AS tile_a",
        f"{_ALL_TILES_EXPR} AS tile_b",
    )
    right_tiles = right.selectExpr(
        "bucket",
        "struct(*) AS b",
        f"{_ALL_TILES_EXPR} AS tile_a",
        f"{_HASHED_TILE_EXPR} AS tile_b",
    )
    return _join_with_fixed_partitions(
        left_tiles, right_tiles, ["bucket", "tile_a", "tile_b"]
    ).select("a", "b")


def _join_with_fixed_partitions(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Join with a fixed number of partitions, which AQE would otherwise coalesce because the input is small."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *keys).join(right.hint("merge"), keys)
