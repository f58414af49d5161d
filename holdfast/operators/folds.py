"""Stratified random splits with exact sizes.

Each class is ordered by a seeded hash of the customer id and divided into contiguous folds. The
result is independent of partitioning and row order. A customer's rows are adjacent, so duplicates
do not leak from training into validation unless a fold boundary falls between them.

No global sort is needed. Row counts per hash bucket identify the few buckets that contain a
boundary. Only their rows are shuffled and ranked; all others are assigned a fold by bucket.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate as running_sums
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.errors import InputError
from holdfast.features import ID_COL, LABEL_COL
from holdfast.functions.values import quoted
from holdfast.operators.frames import without_whole_stage_codegen
from holdfast.operators.ranges import with_running_totals
from holdfast.session import get_shuffle_partitions

FOLD_COL = "fold"
HOLDOUT_FOLD = 1

BUCKET_BITS = 16
ROWS_PER_TASK = 50_000
_TEMP_COLUMNS = ("_start", "_draw", "_copies")


def count_rows_by_class(labelled: DataFrame) -> dict[int, int]:
    """Count the rows in classes 0 and 1. Raise ``InputError`` on any other label."""
    label = F.when(F.col(LABEL_COL).isin(0, 1), F.col(LABEL_COL).cast("int"))
    counts = dict(labelled.groupBy(label).count().collect())
    if None in counts:
        raise InputError(f"{counts[None]} rows have a {LABEL_COL} other than 0 or 1.")
    return {0: counts.get(0, 0), 1: counts.get(1, 0)}


def with_folds(labelled: DataFrame, num_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add a 1-based ``fold``, sized by round-robin over active customers, then churners."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    sizes, offset = {}, 0
    for label, row_count in count_rows_by_class(labelled).items():
        sizes[label] = [
            len(range((fold - offset) % num_folds, row_count, num_folds))
            for fold in range(num_folds)
        ]
        offset += row_count
    return _stratified_split(labelled, sizes, seed)


def with_holdout(labelled: DataFrame, one_in: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``, set to ``HOLDOUT_FOLD`` for ``1 / one_in`` of each class, rounded up."""
    sizes = {}
    for label, row_count in count_rows_by_class(labelled).items():
        holdout_size = -(-row_count // one_in)
        sizes[label] = [holdout_size, row_count - holdout_size]
    return _stratified_split(labelled, sizes, seed)


def _stratified_split(
    labelled: DataFrame, sizes: Mapping[int, Sequence[int]], seed: int
) -> DataFrame:
    """Split each class into folds of the given sizes."""
    boundaries = {
        label: list(running_sums(fold_sizes[:-1]))
        for label, fold_sizes in sizes.items()
    }
    id_hash = F.xxhash64(F.lit(seed), ID_COL)
    bucket = _leading_bits(id_hash)
    boundary_buckets = _find_boundary_buckets(labelled, bucket, boundaries)

    bucket_start = F.lit(None).cast("bigint")
    boundary_bucket_ids = {label: [] for label in boundaries}
    for row in boundary_buckets:
        in_bucket = (F.col(LABEL_COL) == row[LABEL_COL]) & (bucket == row.bucket)
        bucket_start = F.when(in_bucket, row.start).otherwise(bucket_start)
        boundary_bucket_ids[row[LABEL_COL]] += [row.bucket] * row.cuts

    interior_rows = labelled.filter(
        without_whole_stage_codegen(bucket_start.isNull())
    ).withColumn(FOLD_COL, 1 + _count_boundaries_reached(bucket, boundary_bucket_ids))
    boundary_rows = labelled.filter(bucket_start.isNotNull()).withColumns(
        {"_start": bucket_start, "_draw": id_hash}
    )
    num_tasks = ceil(sum(row.rows for row in boundary_buckets) / ROWS_PER_TASK)
    ranked = (
        _rank_by_blocks(boundary_rows, num_tasks)
        if num_tasks > 1
        else _rank_by_sorting(boundary_rows)
    )
    assigned = ranked.withColumn(
        FOLD_COL, 1 + _count_boundaries_reached(F.col("_place"), boundaries)
    )
    return interior_rows.union(assigned.selectExpr(*map(quoted, interior_rows.columns)))


def _find_boundary_buckets(
    labelled: DataFrame, bucket: Column, boundaries: Mapping[int, Sequence[int]]
) -> list[Row]:
    """Collect the buckets that contain a boundary, with their row count and ``start`` offset."""
    bucket_counts = labelled.groupBy(LABEL_COL, bucket.alias("bucket")).agg(
        F.count("*").alias("rows")
    )
    end = F.col("rows_so_far")
    start = end - F.col("rows")
    num_boundaries = _count_boundaries_reached(
        end - 1, boundaries
    ) - _count_boundaries_reached(start - 1, boundaries)
    return (
        with_running_totals(bucket_counts, [LABEL_COL], F.asc("bucket"), ["rows"])
        .select(
            LABEL_COL,
            "bucket",
            "rows",
            start.alias("start"),
            num_boundaries.alias("cuts"),
        )
        .filter("cuts > 0")
        .collect()
    )


def _with_tie_break(df: DataFrame) -> DataFrame:
    """Add ``_block`` and ``_content`` to break ties between a customer's distinct rows."""
    # Adding 0 normalises -0.0 to 0.0, matching groupBy.
    fields_sql = ", ".join(
        f"{quoted(name)} + 0" if dtype in ("double", "float") else quoted(name)
        for name, dtype in df.dtypes
        if name not in _TEMP_COLUMNS
    )
    row_json = without_whole_stage_codegen(F.expr(f"to_json(struct({fields_sql}))"))
    return df.withColumn("_content", row_json).withColumn(
        "_block", _leading_bits(F.xxhash64("_content"))
    )


def _rank_by_sorting(df: DataFrame) -> DataFrame:
    """Add ``_place``, each row's 0-based position in its class, from ``_draw`` and ``_start``."""
    bucket_window = Window.partitionBy(LABEL_COL, "_start").orderBy(
        "_draw", "_block", "_content"
    )
    position = F.col("_start") + F.row_number().over(bucket_window) - 1
    return _with_tie_break(df).withColumn("_place", position)


def _rank_by_blocks(df: DataFrame, num_tasks: int) -> DataFrame:
    """Rank like ``_rank_by_sorting`` when buckets are too large to sort, e.g. due to a hot key.

    Duplicates are collapsed into one row with a count, ranked, then exploded again across many
    tasks. Distinct rows are ranked block by block.
    """
    row_counts = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
    distinct = _with_tie_break(row_counts)
    block_key = [LABEL_COL, "_start", "_draw", "_block"]
    blocks = distinct.groupBy(block_key).agg(F.sum("_copies").alias("_rows"))
    blocks = with_running_totals(
        blocks, [LABEL_COL, "_start"], F.struct("_draw", "_block"), ["_rows"]
    )
    ranked = with_running_totals(
        distinct, block_key, F.asc("_content"), ["_copies"]
    ).join(blocks, block_key)
    last = F.expr("_start + _rows_so_far - _rows + _copies_so_far - 1")
    first = last - F.col("_copies") + 1
    chunk_start = F.col("_piece")
    positions = F.sequence(chunk_start, F.least(chunk_start + ROWS_PER_TASK - 1, last))
    return (
        ranked.withColumn(
            "_piece", F.explode(F.sequence(first, last, F.lit(ROWS_PER_TASK)))
        )
        .repartition(
            min(num_tasks, get_shuffle_partitions(df.sparkSession)), chunk_start
        )
        .withColumn("_place", F.explode(positions))
    )


def _leading_bits(hashed: Column) -> Column:
    return F.shiftright(hashed, 64 - BUCKET_BITS)


def _count_boundaries_reached(
    position: Column, boundaries: Mapping[int, Sequence[int]]
) -> Column:
    """Count the boundaries of the row's class that are at or before ``position``."""
    active, churner = (
        sum(
            ((position >= boundary).cast("int") for boundary in boundaries[label]),
            F.lit(0),
        )
        for label in (0, 1)
    )
    return F.when(F.col(LABEL_COL) == 1, churner).otherwise(active)
