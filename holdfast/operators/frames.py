"""Helpers for combining DataFrames and working with small, fixed-size results."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.values import constant_array


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with disjoint columns and at most one row each into a single row."""
    combined = union_by_name(dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def compute_content_hash(df: DataFrame) -> int:
    """Return a hash of the DataFrame's contents that is independent of row order."""
    return int(df.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0] or 0)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has too few partitions to keep the cores busy.

    Use before expensive per-row work. Large tables already have enough and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a regular column's expression into every pushed filter. Filters on
    a generator's output are not pushed past it, even if it yields a single row.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def without_whole_stage_codegen(value: Column) -> Column:
    """Wrap ``value`` in a no-op that excludes its projection from whole-stage codegen.

    Whole-stage codegen puts a projection into one method, which the JVM will not JIT-compile
    above 8,000 bytes. Projections that contain a lambda are split into short methods instead.
    """
    return F.when(F.exists(F.array(F.lit(True)), lambda x: x), value)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, without starting a Python worker."""
    array = constant_array(records, f"struct<{schema}>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(array))


def with_row_number(df: DataFrame, name: str, *order_by: Column) -> DataFrame:
    """Add a 1-based row number, sorting ascending by ``order_by``.

    Intended for small DataFrames, such as one row per model or feature.
    """
    sort_keys = (key.alias(f"key{i}") for i, key in enumerate(order_by))
    entries = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct("*").alias("row")))
    )
    return (
        df.agg(entries.alias("entries"))
        .select(F.posexplode("entries"))
        .select("col.row.*", (F.col("pos") + 1).alias(name))
    )
