"""Exact top-k search by integer inner product, using one ball tree per shard.

Queries search the shards in rounds of increasing size. After each round, a query's current k-th
best score becomes its threshold for the remaining shards, so their trees can be pruned from the
root. See ``vectors`` for how invalid rows are handled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import ball_tree, vectors
from holdfast.llm.ball_tree import BallTree
from holdfast.llm.sampling import hash_bucket
from holdfast.operators.frames import create_literal_df
from holdfast.workspace import checkpoint

WAVE_GROWTH = 16

_FOUND = "query_id long, vec_id long, score long"
_QUERIES_PER_DESCENT = 1_024


def quantize_embeddings(rows: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` component x to floor(scale * x), or null if x is not finite."""
    embedding = F.col("embedding").cast("array<double>")
    quantized = F.transform(
        embedding, lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x))
    )
    return rows.withColumn("embedding", quantized)


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` highest-scoring rows for each query, excluding self-matches.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by
    ascending ``vec_id``, and scores are clamped to the 64-bit integer range.
    """
    spark = rows.sparkSession
    rows = checkpoint(vectors.filter_valid_vectors(rows, "long"))
    queries = checkpoint(vectors.filter_valid_vectors(queries, "long"))
    (num_rows, dim), num_queries = vectors.get_matrix_shape(rows), queries.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // ball_tree.LEAF_ROWS
    )
    num_shards = max(1, parallelism, math.ceil(num_rows / vectors.rows_per_block(dim)))
    trees = checkpoint(_build_shard_trees(rows, num_shards, dim))

    top_k_df = vectors.top_k_per_query(create_literal_df(spark, [], _FOUND), k)
    for offsets in _iter_search_rounds(num_shards):
        num_blocks = max(
            1,
            math.ceil(
                num_queries * len(offsets) / num_shards / vectors.rows_per_block(dim)
            ),
        )
        shard_offset = F.explode(F.sequence(F.lit(offsets[0]), F.lit(offsets[-1])))
        probes_df = (
            _with_score_threshold(queries, top_k_df, k)
            .withColumn("step", shard_offset)
            .withColumn(
                "shard",
                (hash_bucket(num_shards, "shard", "vec_id") + F.col("step"))
                % num_shards,
            )
        )
        candidates_df = _search_shards(trees, probes_df, num_blocks, dim, k)
        top_k_df = checkpoint(
            vectors.top_k_per_query(candidates_df.unionByName(top_k_df.drop("rank")), k)
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _iter_search_rounds(num_shards: int) -> Iterator[range]:
    """Yield the shard offsets to search in each round, relative to a query's starting shard."""
    start, end = 0, 1
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * WAVE_GROWTH


def _build_shard_trees(rows: DataFrame, num_shards: int, dim: int) -> DataFrame:
    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(*vectors.block_to_numpy(shard, dim))
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    sharded_df = rows.withColumn("shard", hash_bucket(num_shards, "shard", "vec_id"))
    return sharded_df.groupBy("shard").applyInArrow(
        build_tree, "shard long, tree binary"
    )


def _with_score_threshold(queries: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, the minimum score a row needs to enter the query's top ``k``."""
    thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    threshold = F.coalesce("floor", F.lit(ball_tree.LOWEST_SCORE))
    return queries.join(thresholds_df, "vec_id", "left").withColumn("floor", threshold)


def _search_shards(
    trees: DataFrame, probes_df: DataFrame, num_blocks: int, dim: int, k: int
) -> DataFrame:
    """Split each shard's queries into ``num_blocks`` blocks and search its tree with each block."""

    def search_tree(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        ids, points = vectors.block_to_numpy(query_block, dim)
        thresholds = np.asarray(query_block["floor"])
        results = [np.empty((3, 0), np.int64)]
        for tree in map(BallTree.from_bytes, shard["tree"].to_pylist()):
            for start in range(0, len(ids), _QUERIES_PER_DESCENT):
                batch = slice(start, start + _QUERIES_PER_DESCENT)
                results.append(
                    np.stack(
                        tree.search(ids[batch], points[batch], thresholds[batch], k)
                    )
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")))
    query_blocks_df = probes_df.withColumn(
        "block", hash_bucket(num_blocks, "block", "vec_id")
    )
    replicated_trees_df = trees.withColumn("block", block_ids)
    cogrouped = query_blocks_df.groupBy("shard", "block").cogroup(
        replicated_trees_df.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_tree, _FOUND)
