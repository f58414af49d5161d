"""Customer-level aggregation of extracts that may contain duplicate IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features import (
    ID_COL,
    LABEL_COL,
    MISSING_CATEGORY,
    infer_features,
    require_columns,
)
from holdfast.functions.values import nan_to_null, quoted, nan_to_null_exprs
from holdfast.operators.frames import union_by_name
from holdfast.operators.joins import salted_lookup

BALANCE_COL = "avg_monthly_balance"


def union_extracts(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union both extracts, tagged by ``dataset``. Scoring rows have a null label."""
    shared_cols = [ID_COL, *(feature.name for feature in infer_features(labelled))]
    require_columns(scoring, shared_cols, "The scoring table")
    return union_with_dataset_tag(
        labelled, scoring.selectExpr(*map(quoted, shared_cols))
    )


def union_with_dataset_tag(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union two DataFrames, prepending a ``dataset`` column that identifies the source."""
    return union_by_name(
        df.select(F.lit(dataset).alias("dataset"), "*")
        for dataset, df in (("labelled", labelled), ("scoring", scoring))
    )


def max_balance() -> Column:
    """Return an aggregate expression for a customer's maximum balance, ignoring NaNs."""
    return F.max(nan_to_null(BALANCE_COL)).alias(BALANCE_COL)


def with_category(df: DataFrame, customers: DataFrame, category_col: str) -> DataFrame:
    """Add each customer's minimum ``category_col`` value without dropping or duplicating rows."""
    lookup_df = customers.groupBy(ID_COL).agg(F.min(category_col).alias(category_col))
    return salted_lookup(df, lookup_df, ID_COL).fillna(MISSING_CATEGORY, category_col)


def audit_duplicate_ids(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Report IDs duplicated within or across the extracts, with any feature or label conflicts.

    Rows are compared by a 128-bit fingerprint to avoid shuffling the feature columns.
    """
    combined_df = union_extracts(labelled, scoring)
    value_exprs = list(
        nan_to_null_exprs(combined_df.drop("dataset", ID_COL, LABEL_COL)).values()
    )
    # Spark's hash functions skip nulls, so (null, 1) and (1, null) would collide without null flags.
    null_flags = [f"isnull({expr})" for expr in value_exprs]
    versions_df = (
        combined_df.selectExpr(
            ID_COL,
            LABEL_COL,
            "dataset = 'labelled' AS is_labelled",
            f"xxhash64({', '.join(value_exprs)}) AS half1",
            f"xxhash64({', '.join(null_flags + value_exprs)}) AS half2",
        )
        .groupBy(ID_COL, "half1", "half2")
        .agg(
            F.expr("count_if(is_labelled) AS labelled_rows"),
            F.expr("count_if(NOT is_labelled) AS scoring_rows"),
            F.min(LABEL_COL).alias("lowest_label"),
            F.max(LABEL_COL).alias("highest_label"),
        )
    )
    return (
        versions_df.groupBy(ID_COL)
        .agg(
            F.sum("labelled_rows").alias("labelled_rows"),
            F.sum("scoring_rows").alias("scoring_rows"),
            F.count("*").alias("feature_versions"),
            (~F.min("lowest_label").eqNullSafe(F.max("highest_label"))).alias(
                "label_conflict"
            ),
        )
        .filter("labelled_rows + scoring_rows > 1")
        .withColumn("in_both", F.expr("labelled_rows > 0 AND scoring_rows > 0"))
    )
