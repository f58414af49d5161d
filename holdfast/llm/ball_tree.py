"""A ball tree for maximum inner product search over one shard of integer vectors.

Based on Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (2012): for a query q, the
score of any point in a ball with centre c and radius r is at most <q, c> + r |q|.
"""

import heapq
import io
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 128

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
# Sentinel for an unfilled slot in a query's top-k results.
_VACANT = np.iinfo(np.int64).max
# Relative radius padding, well above any floating-point rounding error in the bounds.
_MARGIN = 1e-9


@dataclass(frozen=True)
class BallTree:
    """An array-backed tree. Node n spans rows ``order[start:end]`` and has children 2n+1 and 2n+2.

    ``ids`` are sorted ascending, so ties are broken by the smaller row index.
    """

    ids: np.ndarray
    points: np.ndarray
    order: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "BallTree":
        """Build a tree from one or more rows.

        Nodes are split at the median along the axis between two distant points, until each leaf
        has at most ``LEAF_ROWS`` rows.
        """
        id_order = np.argsort(ids)
        ids, points, order = ids[id_order], points[id_order], np.arange(len(ids))
        num_leaves = 1 << ((len(ids) - 1) // LEAF_ROWS).bit_length()
        spans, centres, radii = [(0, len(ids))], [], []
        for node in range(2 * num_leaves - 1):
            start, end = spans[node]
            node_points = points[order[start:end]].astype(float)
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(
                distances.max() + _MARGIN * np.linalg.norm(node_points, axis=1).max()
            )
            if node < num_leaves - 1:
                pivot = node_points[distances.argmax()]
                axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                order[start:end] = order[start:end][
                    np.argsort(node_points @ axis, kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids, points, order, np.array(spans), np.array(centres), np.array(radii)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and scores of each query's top ``k`` matches.

        Self-matches and rows below the query's minimum score are excluded. Queries traverse the
        tree together, visiting the queued node with the highest upper bound first. Each query
        prunes nodes whose bound is below its minimum score, which rises to its current ``k``-th
        best score.
        """
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        min_scores = min_scores.copy()
        scores = np.full((len(queries), k), LOWEST_SCORE)
        rows = np.full((len(queries), k), _VACANT)
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= min_scores[active]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.spans):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = (
                        float_queries[active] @ self.centres[child]
                        + norms[active] * self.radii[child]
                    )
                    bounds = np.maximum(bounds, LOWEST_SCORE)
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
                continue
            leaf_rows = self.order[slice(*self.spans[node])]
            products = inner_products(queries[active], self.points[leaf_rows])
            is_not_self = self.ids[leaf_rows] != query_ids[active, None]
            is_candidate = is_not_self & (products >= min_scores[active, None])
            has_candidate = is_candidate.any(axis=1)
            active = active[has_candidate]
            products = products[has_candidate]
            is_candidate = is_candidate[has_candidate]
            all_scores = np.hstack(
                [scores[active], np.where(is_candidate, products, LOWEST_SCORE)]
            )
            all_rows = np.hstack(
                [rows[active], np.where(is_candidate, leaf_rows, _VACANT)]
            )
            top_k = np.lexsort((all_rows, ~all_scores))[:, :k]
            scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
            rows[active] = np.take_along_axis(all_rows, top_k, axis=1)
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
        is_filled = rows != _VACANT
        return (
            query_ids[np.nonzero(is_filled)[0]],
            self.ids[rows[is_filled]],
            scores[is_filled],
        )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products for all pairs of rows, clamped to the int64 range."""
    float_left = left.astype(float)
    float_right = right.astype(float)
    if np.abs(float_left).max() * np.abs(float_right).max() * left.shape[1] < 2**53:
        return (float_left @ float_right.T).astype(np.int64)
    exact_products = left.astype(object) @ right.astype(object).T
    return exact_products.clip(LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)
