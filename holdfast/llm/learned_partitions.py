"""Approximate nearest neighbour search by inner product over learned partitions.

A router trained on bounded samples assigns each row to one partition. Each query probes its most
probable partitions and ranks their rows by exact score. Zero vectors have no direction and are
excluded. See ``vectors`` for how other invalid rows are handled.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import constant_array
from holdfast.llm import vectors
from holdfast.llm.router import NestedRouter, Router
from holdfast.llm.sampling import bounded_sample, hash_bucket
from holdfast.workspace import checkpoint

log = logging.getLogger(__name__)

SAMPLE_ROWS_PER_PARTITION = 64
MAX_ROUTER_BYTES = 64 * 1024 * 1024

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, part long"
_MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PartitionIndex:
    """Vector index holding the router, the rows with partition id ``part``, and partition sizes."""

    router: Router | NestedRouter
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls, df: DataFrame, sample_rows: int = 16_384, seed: int = 0
    ) -> "PartitionIndex":
        """Index all rows, training each router on a sample of at most ``sample_rows``.

        The partition count grows with the square root of the row count, capped so that the router,
        which is sent to every task, stays within about ``MAX_ROUTER_BYTES``. If one sample is too
        small to train that many partitions, it is used to learn coarse regions, and each region is
        subpartitioned using its own sample.
        """
        df = checkpoint(_filter_nonzero_vectors(df))
        num_rows, dim = vectors.get_matrix_shape(df)
        _, sample = vectors.block_to_numpy(
            bounded_sample(df, sample_rows, seed).toArrow(), dim
        )
        num_partitions = min(
            math.isqrt(num_rows) // 2, MAX_ROUTER_BYTES // (8 * (dim + 1))
        )
        router = _fit_router(sample, num_partitions, seed)
        if router.partitions < num_partitions and len(sample) < num_rows:
            router = _fit_nested_router(df, router, num_partitions, sample_rows, seed)
        indexed_df = checkpoint(_assign_partitions(df, router))
        return cls(
            router, indexed_df, _count_rows_per_partition(indexed_df, router.partitions)
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 512, seed: int = 0
    ) -> np.ndarray:
        """Return recall@k for each probe count, starting at 1.

        Ground truth is a brute-force search of all rows for at most ``max_queries`` queries.
        """
        dim = self.router.width
        query_sample = bounded_sample(
            _filter_nonzero_vectors(queries), max_queries, seed
        ).toArrow()
        ids, points = vectors.block_to_numpy(query_sample.sort_by("vec_id"), dim)
        broadcast_queries = self.rows.sparkSession.sparkContext.broadcast((ids, points))

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_block(
                    *broadcast_queries.value, batch, k
                ).to_batches()

        ground_truth = vectors.top_k_per_query(
            self.rows.mapInArrow(search_batches, _CANDIDATE_SCHEMA), k
        ).toArrow()
        if not ground_truth.num_rows:
            return np.ones(len(self.sizes))
        probe_ranks = np.vstack(
            [
                ranking.argsort().astype(np.int32)
                for ranking in _iter_partition_rankings(self.router, points)
            ]
        )
        hit_ranks = probe_ranks[
            np.searchsorted(ids, ground_truth["query_id"]), ground_truth["part"]
        ]
        return (
            np.bincount(hit_ranks, minlength=len(self.sizes)).cumsum()
            / ground_truth.num_rows
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours in its ``probes`` most probable partitions.

        Self-matches are excluded. A query probes more partitions while it has fewer than ``k``
        candidates. To handle skew, the rows of large partitions and the queries of hot partitions
        are split into blocks, and each pair of blocks is searched in a separate task.
        """
        router, sizes = self.router, self.sizes

        def select_partitions(ranking: np.ndarray) -> pa.Array:
            ranked_sizes = sizes[ranking]
            should_probe = (np.arange(len(sizes)) < probes) | (
                ranked_sizes.cumsum(axis=1) - ranked_sizes <= k
            )
            should_probe &= ranked_sizes > 0
            offsets = np.append(0, should_probe.sum(axis=1).cumsum())
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), ranking[should_probe]
            )

        @F.arrow_udf("array<long>")
        def route(embeddings: pa.Array) -> pa.Array:
            rankings = _iter_partition_rankings(
                router, vectors.matrix(embeddings, router.width)
            )
            return pa.concat_arrays(list(map(select_partitions, rankings)))

        def rerank(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _search_block(
                *vectors.block_to_numpy(query_block, router.width), row_block, k
            )

        routed_df = checkpoint(
            _filter_nonzero_vectors(queries).withColumn("part", route("embedding"))
        )
        probes_df = routed_df.withColumn("part", F.explode("part"))
        num_row_blocks = self._blocks(sizes)
        num_query_blocks = self._blocks(
            _count_rows_per_partition(probes_df, len(sizes))
        )
        group_keys = "part", "row_block", "query_block"
        query_blocks_df = _replicate_for_block_join(
            probes_df, "query_block", num_query_blocks, "row_block", num_row_blocks
        )
        row_blocks_df = _replicate_for_block_join(
            self.rows, "row_block", num_row_blocks, "query_block", num_query_blocks
        )
        cogrouped = query_blocks_df.groupBy(*group_keys).cogroup(
            row_blocks_df.groupBy(*group_keys)
        )
        top_k_df = vectors.top_k_per_query(
            cogrouped.applyInArrow(rerank, _CANDIDATE_SCHEMA), k
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _blocks(self, counts: np.ndarray) -> Column:
        """Return the number of blocks for each row's partition, given per-partition ``counts``."""
        num_blocks = np.maximum(
            1, -(-counts // vectors.rows_per_block(self.router.width))
        )
        return constant_array(num_blocks.tolist(), "long")[F.col("part")]


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_rows: int = 16_384,
) -> DataFrame:
    """Index ``df`` and search it with the fewest probes whose measured recall reaches ``recall``.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by
    ascending ``vec_id``.
    """
    index = PartitionIndex.build(df, sample_rows)
    recall_curve = index.recall_by_probes(queries, k)
    probes = min(len(recall_curve), int(np.searchsorted(recall_curve, recall)) + 1)
    log.info(
        "Probing %d of %d partitions: recall %.3f",
        probes,
        len(recall_curve),
        recall_curve[probes - 1],
    )
    return index.search(queries, k, probes)


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    is_nonzero = F.exists(F.col("embedding").cast("array<double>"), lambda x: x != 0)
    return vectors.filter_valid_vectors(df.filter(is_nonzero), "double")


def _fit_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Fit a router, capping ``num_partitions`` at one per ``SAMPLE_ROWS_PER_PARTITION`` rows."""
    max_partitions = len(sample) // SAMPLE_ROWS_PER_PARTITION
    return Router.fit(sample, max(1, min(num_partitions, max_partitions)), seed)


def _fit_nested_router(
    df: DataFrame,
    region_router: Router,
    num_partitions: int,
    sample_rows: int,
    seed: int,
) -> NestedRouter:
    """Allocate ``num_partitions`` across regions by size and fit each region's router in a task."""
    assigned_df = _assign_partitions(df, region_router)
    dim = region_router.width
    sizes = np.maximum(
        1, _count_rows_per_partition(assigned_df, region_router.partitions)
    )
    partitions_per_region = np.round(num_partitions * sizes / sizes.sum()).astype(int)

    def fit_subrouter(region: pa.Table) -> pa.Table:
        region_id = region["part"][0].as_py()
        sample = region.sort_by([("draw", "ascending"), ("vec_id", "ascending")])[
            :sample_rows
        ]
        router = _fit_router(
            vectors.matrix(sample["embedding"], dim),
            partitions_per_region[region_id],
            seed,
        )
        return pa.table(
            {
                "part": [region_id],
                "weights": [router.weights.ravel()],
                "bias": [router.bias],
            }
        )

    sample_key = hash_bucket(
        constant_array(sizes.tolist(), "long")[F.col("part")],
        f"region {seed}",
        "vec_id",
    )
    samples = (
        assigned_df.withColumn("draw", sample_key)
        .filter(F.col("draw") < sample_rows)
        .groupBy("part")
    )
    params_df = samples.applyInArrow(
        fit_subrouter, "part long, weights array<double>, bias array<double>"
    )
    subrouters = [Router.fit(np.empty((0, dim)), 1, seed)] * region_router.partitions
    for region_id, weights, bias in zip(*params_df.toArrow().columns):
        weight_matrix = np.asarray(weights.values).reshape(dim, -1)
        subrouters[region_id.as_py()] = Router(weight_matrix, np.asarray(bias.values))
    return NestedRouter(region_router, subrouters)


def _assign_partitions(df: DataFrame, router: Router | NestedRouter) -> DataFrame:
    @F.arrow_udf("long")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.home(vectors.matrix(embeddings, router.width)))

    return df.withColumn("part", predict_partition("embedding"))


def _iter_partition_rankings(
    router: Router | NestedRouter, points: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the router's partition rankings for ``points`` in batches to bound memory use."""
    batch_size = max(1, _MAX_SCORES_PER_BATCH // router.partitions)
    return (
        router.ranking(points[start : start + batch_size])
        for start in range(0, len(points), batch_size)
    )


def _count_rows_per_partition(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(num_partitions)])


def _replicate_for_block_join(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_block_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row to one block on its join side and replicate it to all blocks on the other."""
    other_block_ids = F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    return df.withColumn(
        block_col, hash_bucket(num_blocks, block_col, "vec_id")
    ).withColumn(other_block_col, other_block_ids)


def _search_block(
    query_ids: np.ndarray, queries: np.ndarray, rows: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within a block of indexed rows.

    Candidates are selected by matrix multiplication. Its rounding error depends on the block shape,
    so the final scores are recomputed one component at a time.
    """
    rows = rows.sort_by("vec_id")
    ids, points = vectors.block_to_numpy(rows, queries.shape[1])
    # Only the first k duplicates of a vector can rank, plus one more in case of a self-match.
    vector_bytes = np.ascontiguousarray(points).view(f"V{points.shape[1] * 8}").ravel()
    is_candidate = (
        vectors.cumcount(np.unique(vector_bytes, return_inverse=True)[1]) <= k
    )
    ids = ids[is_candidate]
    points = points[is_candidate]
    partition_ids = np.asarray(rows["part"])[is_candidate]

    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int64),
        )
    ]
    for query_idx, row_idx in _iter_candidate_pairs(queries, points, k + 1):
        is_not_self = query_ids[query_idx] != ids[row_idx]
        query_idx = query_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        scores = np.zeros(len(row_idx))
        for component in range(points.shape[1]):
            scores += queries[query_idx, component] * points[row_idx, component]
        order = np.lexsort((row_idx, -scores))
        top_idx = order[vectors.cumcount(query_idx[order]) < k]
        results.append(
            (
                query_ids[query_idx[top_idx]],
                ids[row_idx[top_idx]],
                scores[top_idx],
                partition_ids[row_idx[top_idx]],
            )
        )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score", "part"]
    )


def _iter_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, point) index arrays for each query's top ``k``, allowing for rounding error."""
    if not len(points):
        return
    k, dim = min(k, len(points)), points.shape[1]
    tolerance = 4 * dim * np.finfo(float).eps * np.linalg.norm(points, axis=1).max()
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(points))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        scores = batch @ points.T
        thresholds = np.partition(scores, -k, axis=1)[:, -k]
        thresholds -= tolerance * np.linalg.norm(batch, axis=1)
        query_idx, row_idx = np.nonzero(scores >= thresholds[:, None])
        yield start + query_idx, row_idx
