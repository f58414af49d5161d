"""Shared utilities for exact and approximate vector search.

Both take DataFrames with ``vec_id`` and ``embedding`` columns and handle edge cases the same way:

- Rows with a null id, a null vector, or a null or non-finite component are dropped.
- Rows are deduplicated by id, keeping the lexicographically largest vector.
- Shorter vectors are zero-padded to match longer ones.
- Other columns are ignored, and the result is empty if there are no queries or no candidates.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target vector components per block. Each task holds one candidate block and one query block.
BLOCK_COMPONENTS = 1 << 21


def filter_valid_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for valid rows, deduplicated by ``vec_id``."""
    all_finite = F.forall(
        F.col("embedding").cast("array<double>"), lambda x: F.abs(x) < math.inf
    )
    return (
        rows.filter(F.col("vec_id").isNotNull() & all_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(F.col("embedding").cast(f"array<{element_type}>")).alias("embedding")
        )
    )


def get_matrix_shape(rows: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum embedding dimension (at least 1)."""
    count, dim = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, dim or 1


def rows_per_block(dim: int) -> int:
    """Return the number of ``dim``-dimensional vectors per block (at least 1)."""
    return max(1, BLOCK_COMPONENTS // dim)


def matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, truncating or zero-padding each row to ``dim``."""
    lengths = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors))
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    value_mask = np.arange(max(dim, lengths.max())) < lengths[:, None]
    padded = np.zeros(value_mask.shape, values.dtype)
    padded[value_mask] = values
    return padded[:, :dim]


def block_to_numpy(
    rows: pa.Table | pa.RecordBatch, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a block of Arrow rows to a NumPy id array and embedding matrix."""
    return np.asarray(rows["vec_id"]), matrix(rows["embedding"], dim)


def cumcount(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, in input order."""
    sort_indices = np.argsort(groups, kind="stable")
    sorted_groups = groups[sort_indices]
    positions = np.empty(len(groups), np.int64)
    positions[sort_indices] = np.arange(len(groups)) - np.searchsorted(
        sorted_groups, sorted_groups
    )
    return positions


def top_k_per_query(scores_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query by score with a ``rank``; lower ``vec_id`` breaks ties.

    Spark keeps only ``k`` rows per query in each task before the shuffle.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = scores_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k)
