"""Exact top-k inner product search, implemented as a Voronoi-partitioned join.

Queries and data are assigned to the Voronoi cells of a few pivots. Small per-cell summaries bound the
search radius of each group of query cells; a data row is replicated only to groups whose bound it meets;
and each group is searched locally, in tiles of bounded size. Pivots affect the cost, never the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scorebook.llm.partitioning import bounded_sample, get_shuffle_partitions
from scorebook.llm.vectors import as_matrix, deduplicate_embeddings, iter_row_slices
from scorebook.llm.voronoi import (
    DataSummary,
    JoinPlan,
    QuerySummary,
    pivot_distances,
    lift_data,
    lift_queries,
)
from scorebook.storage import scratch_scope, scratch_table

_MIN_GROUPS = 4


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    max_pivots: int = 1024,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return up to ``k`` top-scoring data rows per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    ``vec_id``. Scores are exact longs if both inputs hold integers, and doubles otherwise; long overflow
    raises an error. Short vectors are zero-padded. Null ids and invalid vectors are dropped and ids are
    deduplicated, as in :func:`~scorebook.llm.vectors.deduplicate_embeddings`. The result is empty if
    either input is empty. Each task holds about ``block_bytes`` of each input.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    spark = data.sparkSession
    score_type = "bigint" if is_integral else "double"
    with scratch_scope(spark) as persist_result:
        queries, data = (
            scratch_table(deduplicate_embeddings(df).dropna()) for df in (queries, data)
        )
        (query_count, query_dim, _), (data_count, data_dim, max_norm) = (
            _compute_vector_stats(queries),
            _compute_vector_stats(data),
        )
        if not (query_count and data_count and k > 0):
            return spark.createDataFrame(
                [], f"query_id bigint, rank int, vec_id bigint, score {score_type}"
            )
        dim = max(query_dim, data_dim, 1)
        pivot_sample = bounded_sample(
            data, "vec_id", min(max_pivots, math.isqrt(data_count)), data_count
        ).toArrow()
        cells = _VoronoiCells(
            lift_data(
                as_matrix(pivot_sample["embedding"].combine_chunks(), dim), max_norm
            ),
            max_norm,
        )
        tiles = _build_tiles(
            queries, data, cells, k + skip_own_id, max(block_bytes // (8 * dim), 1)
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            return _top_k_in_tile(
                tile, dim, k, skip_own_id, np.int64 if is_integral else np.float64
            )

        candidates = tiles.groupBy("group", "query_block", "data_block").applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return persist_result(
            candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )


@dataclass(frozen=True)
class _VoronoiCells:
    """The lifted pivots and the maximum norm used to scale data vectors."""

    pivots: np.ndarray
    longest: float

    def map(
        self, df: DataFrame, is_query: bool, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to bounded-size batches of rows and their distances to all pivots."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_row_slices(len(batch), len(self.pivots)):
                    vectors = as_matrix(
                        batch[row_slice]["embedding"], self.pivots.shape[1] - 1
                    )
                    points = (
                        lift_queries(vectors)
                        if is_query
                        else lift_data(vectors, self.longest)
                    )
                    yield func(batch[row_slice], pivot_distances(points, self.pivots))

        return df.mapInArrow(map_batches, schema)


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    return df.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()


def _build_tiles(
    queries: DataFrame,
    data: DataFrame,
    cells: _VoronoiCells,
    num_neighbors: int,
    block_rows: int,
) -> DataFrame:
    """Assign queries to groups, replicate data rows to the groups that need them, and split groups into tiles."""
    data_summary = _summarise_data(data, cells, num_neighbors)
    assigned_queries, query_summary = _assign_query_cells(queries, cells, data_summary)
    plan = JoinPlan.of(
        cells.pivots,
        query_summary,
        min(block_rows, query_summary.counts.sum() // _MIN_GROUPS + 1),
    )

    def replicate(batch: pa.RecordBatch, distances: np.ndarray) -> pa.RecordBatch:
        row_indices, group_ids = np.nonzero(plan.needed_by(distances))
        return batch.take(row_indices).append_column(
            "group", pa.array(group_ids, pa.int32())
        )

    def array_lookup(values: np.ndarray, index_col: str) -> Column:
        return F.get(
            F.from_json(F.lit(str(values.astype(int).tolist())), "array<int>"),
            index_col,
        )

    min_blocks = math.ceil(get_shuffle_partitions(data.sparkSession) / len(plan.groups))
    query_counts = np.array(
        [query_summary.counts[group].sum() for group in plan.groups]
    )
    num_query_blocks = array_lookup(np.ceil(query_counts / block_rows), "group")
    num_data_blocks = array_lookup(
        np.maximum(np.ceil(plan.most_data_rows(data_summary) / block_rows), min_blocks),
        "group",
    )
    query_tiles = assigned_queries.select(
        "vec_id",
        "embedding",
        array_lookup(plan.group_of_cells(), "cell").alias("group"),
    ).select(
        "*",
        F.lit(True).alias("is_query"),
        F.pmod(F.hash("vec_id"), num_query_blocks).alias("query_block"),
        F.explode(F.sequence(F.lit(0), num_data_blocks - 1)).alias("data_block"),
    )
    data_tiles = cells.map(
        data, False, replicate, f"{data.schema.toDDL()}, group int"
    ).select(
        "*",
        F.lit(False).alias("is_query"),
        F.explode(F.sequence(F.lit(0), num_query_blocks - 1)).alias("query_block"),
        F.pmod(F.hash("vec_id"), num_data_blocks).alias("data_block"),
    )
    return query_tiles.unionByName(data_tiles)


def _summarise_data(
    data: DataFrame, cells: _VoronoiCells, num_neighbors: int
) -> DataSummary:
    def assign_cells(_: pa.RecordBatch, distances: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}
        )

    assignments = scratch_table(
        cells.map(data, False, assign_cells, "cell bigint, distance double")
    )
    num_cells = len(cells.pivots)
    summary = DataSummary(
        np.zeros(num_cells, int),
        np.zeros(num_cells),
        np.full((num_cells, num_neighbors), np.inf),
    )
    for cell, count, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        summary.counts[cell], summary.radii[cell] = count, radius
    ranked = assignments.withColumn(
        "place", F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    )
    for cell, distance, rank in ranked.filter(
        F.col("place") <= num_neighbors
    ).collect():
        summary.nearest[cell, rank - 1] = distance
    return summary


def _assign_query_cells(
    queries: DataFrame, cells: _VoronoiCells, data_summary: DataSummary
) -> tuple[DataFrame, QuerySummary]:
    def assign_cells(batch: pa.RecordBatch, distances: np.ndarray) -> pa.RecordBatch:
        radii = data_summary.search_radii(distances)
        cell_columns = {
            "cell": distances.argmin(axis=1).astype(np.int32),
            "radius": radii,
            "reach": distances.min(1) + radii,
        }
        return pa.record_batch(
            {"vec_id": batch["vec_id"], "embedding": batch["embedding"], **cell_columns}
        )

    schema = f"{queries.schema.toDDL()}, cell int, radius double, reach double"
    num_cells = len(cells.pivots)
    assigned_queries = scratch_table(cells.map(queries, True, assign_cells, schema))
    summary = QuerySummary(
        np.zeros(num_cells, int), np.zeros(num_cells), np.zeros(num_cells)
    )
    for cell, *stats in (
        assigned_queries.groupBy("cell")
        .agg(F.count("*"), F.max("radius"), F.max("reach"))
        .collect()
    ):
        summary.counts[cell], summary.search_radii[cell], summary.reaches[cell] = stats
    return assigned_queries, summary


def _top_k_in_tile(
    tile: pa.Table, dim: int, k: int, skip_own_id: bool, dtype: type
) -> pa.Table:
    sides = [
        tile.filter(pc.field("is_query") == is_query).sort_by("vec_id")
        for is_query in (True, False)
    ]
    query_ids, data_ids = (side["vec_id"].to_numpy() for side in sides)
    queries, data = (
        as_matrix(side["embedding"].combine_chunks(), dim, dtype) for side in sides
    )
    num_neighbors = min(k + skip_own_id, len(data))
    scorer = _make_scorer(queries, data)
    results = [
        pa.table(
            {
                "query_id": query_ids[:0],
                "vec_id": data_ids[:0],
                "score": np.empty(0, dtype),
            }
        )
    ]
    for row_slice in iter_row_slices(len(queries) if num_neighbors else 0, len(data)):
        scores = scorer(row_slice)
        cutoff = np.partition(scores, -num_neighbors, axis=1)[:, [-num_neighbors]]
        above_cutoff = scores > cutoff
        tied = scores == cutoff
        tied &= np.cumsum(
            tied, axis=1, dtype=np.int32
        ) <= num_neighbors - above_cutoff.sum(axis=1, keepdims=True)
        row, column = np.nonzero(above_cutoff | tied)
        results.append(
            pa.table(
                [query_ids[row_slice][row], data_ids[column], scores[row, column]],
                results[0].column_names,
            )
        )
    top_k = pa.concat_tables(results).combine_chunks()
    return (
        top_k.filter(pc.field("query_id") != pc.field("vec_id"))
        if skip_own_id
        else top_k
    )


def _make_scorer(
    queries: np.ndarray, data: np.ndarray
) -> Callable[[slice], np.ndarray]:
    """Build a scorer that uses fast floating-point multiplication unless integer inputs could lose precision."""
    float_queries = queries.astype(np.float64, copy=False)
    float_data = data.astype(np.float64, copy=False).T
    score_bound = np.abs(float_queries).sum(axis=1).max(initial=0) * np.abs(
        float_data
    ).max(initial=0)

    def score(row_slice: slice) -> np.ndarray:
        scores = float_queries[row_slice] @ float_data
        if data.dtype == np.float64 or score_bound < 2**53:
            return scores.astype(data.dtype, copy=False)
        if np.abs(scores).max() >= 2**63:
            raise OverflowError(
                "an inner product does not fit in a long; search these vectors as doubles"
            )
        return queries[row_slice] @ data.T

    return score
