"""Distributed connected components for graphs too large for a single machine.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every edge points
from a ``node`` to a smaller ``parent``. Two alternating steps contract each component into a star
rooted at its smallest node, without ever increasing the edge count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.sampling import hash_bucket
from holdfast.operators.joins import salted_lookup
from holdfast.workspace import checkpoint

EDGES_PER_GROUP = 500_000

_EDGE_SCHEMA = "node long, parent long"


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, as ``component_id``.

    ``pairs_df`` has two columns of non-null ids, in any order and possibly with duplicates. Each
    batch is reduced to a forest map-side, before any checkpoint or shuffle.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _contract_to_stars(batch).to_batches()

    def contract_group(group: pa.Table) -> pa.Table:
        return _contract_to_stars(group)

    edges_df = checkpoint(
        pairs_df.toDF("node", "parent").mapInArrow(contract_batches, _EDGE_SCHEMA)
    )
    parallelism = pairs_df.sparkSession.sparkContext.defaultParallelism
    num_groups = max(parallelism, math.ceil(edges_df.count() / EDGES_PER_GROUP))
    while True:
        # A node has at most one outgoing edge per previous group, regardless of its in-degree.
        grouped = edges_df.withColumn(
            "group", hash_bucket(num_groups, "group", "node")
        ).groupBy("group")
        edges_df = checkpoint(
            grouped.applyInArrow(contract_group, _EDGE_SCHEMA).coalesce(num_groups)
        )
        if _is_star_forest(edges_df):
            return edges_df.groupBy("node").agg(F.min("parent").alias("component_id"))
        edges_df = _compress_paths(edges_df)


def _contract_to_stars(edges: pa.Table | pa.RecordBatch) -> pa.Table:
    """Return edges linking each node directly to the smallest node in its local component."""
    endpoints = np.concatenate([edges["node"], edges["parent"]]).astype(np.int64)
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, halving every path (pointer jumping)."""
    grandparents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = salted_lookup(edges_df, grandparents_df, "parent")
    return joined_df.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    labels_df = edges_df.unionByName(edges_df.withColumn("node", F.col("parent")))
    conflicts_df = labels_df.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("undecided")
    )
    return not conflicts_df.agg(F.bool_or("undecided")).first()[0]
