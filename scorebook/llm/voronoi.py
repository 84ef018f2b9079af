"""Voronoi partitioning around pivots, and distance bounds for a k-nearest-neighbour join (Lu et al., 2012).

The inner product is not a metric, so vectors are first lifted onto a unit sphere: data vectors are divided
by the maximum data norm and given an extra component that brings them to unit norm, and queries are
normalised. For any query, a higher inner product then corresponds to a smaller Euclidean distance.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from scorebook.llm.vectors import normalise_rows

# Well above the rounding error of a distance on the unit sphere, so rounding never prunes a true neighbour.
_DISTANCE_TOLERANCE = 1e-5
_DIAMETER = 2.0


def lift_data(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map data vectors onto the unit sphere. Their norms must not exceed ``max_norm``."""
    scaled = vectors / (max_norm or 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    """Map queries onto the sphere's equator. A zero query stays at the origin, equidistant from all data vectors."""
    return np.column_stack([normalise_rows(vectors), np.zeros(len(vectors))])


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every point to every pivot."""
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


class DataSummary(NamedTuple):
    """Per-cell data statistics: row count, maximum distance to the pivot, and the k smallest such distances."""

    counts: np.ndarray
    radii: np.ndarray
    nearest: np.ndarray

    def search_radii(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's k-th neighbour distance, where k is the width of ``nearest``."""
        k = self.nearest.shape[1]
        upper_bounds = (pivot_dists[:, :, None] + self.nearest).reshape(
            len(pivot_dists), -1
        )
        return (
            np.minimum(np.partition(upper_bounds, k - 1, axis=1)[:, k - 1], _DIAMETER)
            + _DISTANCE_TOLERANCE
        )


class QuerySummary(NamedTuple):
    """Per-cell query statistics: count, maximum search radius, and reach (maximum search extent from the pivot)."""

    counts: np.ndarray
    search_radii: np.ndarray
    reaches: np.ndarray


@dataclass(frozen=True)
class JoinPlan:
    """Groups of neighbouring query cells, with the pruning rules that select each group's candidate data rows."""

    pivot_gaps: np.ndarray
    queries: QuerySummary
    groups: list[np.ndarray]

    @classmethod
    def of(
        cls, pivots: np.ndarray, queries: QuerySummary, queries_per_group: int
    ) -> "JoinPlan":
        """Build each group greedily from a seed cell and its nearest cells, up to ``queries_per_group`` queries."""
        distances = pivot_distances(pivots, pivots)
        unassigned = np.flatnonzero(queries.counts)
        groups = []
        while len(unassigned):
            unassigned = unassigned[
                np.argsort(distances[unassigned[-1], unassigned], kind="stable")
            ]
            num_cells = max(
                int(
                    np.searchsorted(
                        np.cumsum(queries.counts[unassigned]),
                        queries_per_group,
                        "right",
                    )
                ),
                1,
            )
            groups.append(unassigned[:num_cells])
            unassigned = unassigned[num_cells:]
        return cls(distances, queries, groups)

    def group_of_cells(self) -> np.ndarray:
        """Return each cell's group id, or -1 for a cell without queries."""
        group_ids = np.full(len(self.pivot_gaps), -1)
        for group_id, cells in enumerate(self.groups):
            group_ids[cells] = group_id
        return group_ids

    def most_data_rows(self, data: DataSummary) -> np.ndarray:
        """Return an upper bound on the number of data rows each group needs, using only the summaries."""
        in_reach = self.pivot_gaps - data.radii <= self.queries.reaches[:, None]
        return np.array(
            [data.counts[in_reach[cells].any(axis=0)].sum() for cells in self.groups]
        )

    def needed_by(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return a row-by-group mask of the data rows that are candidate neighbours for each group's queries.

        A row is a candidate only if it lies within a query cell's reach, and within that cell's search
        radius of the hyperplane separating it from the row's own cell.
        """
        row_cells = pivot_dists.argmin(axis=1)
        squared_dist_diff = pivot_dists**2 - pivot_dists.min(axis=1, keepdims=True) ** 2
        is_candidate = pivot_dists <= self.queries.reaches
        is_candidate &= (
            squared_dist_diff
            <= 2 * self.queries.search_radii * self.pivot_gaps[row_cells]
            + _DISTANCE_TOLERANCE
        )
        return np.column_stack(
            [is_candidate[:, cells].any(axis=1) for cells in self.groups]
        )
