"""Unpivot a wide customer table to long format so one aggregation covers every feature."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features import (
    MISSING_CATEGORY,
    Feature,
    get_numeric_features,
    get_text_features,
)
from holdfast.functions.values import constant_array, quoted
from holdfast.operators.frames import create_literal_df, union_by_name

# Columns are scanned in batches; Parquet column pruning avoids rereading feature data. With much
# wider batches, Spark's generated code is too large for the JVM to compile and runs far slower.
COLUMNS_PER_SCAN = 16


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[Feature], *keep_cols: str
) -> DataFrame:
    """Unpivot numeric features to ``keep_cols``, ``feature_no`` and a nullable double ``value``."""
    return _cells(df, get_numeric_features(features), keep_cols, "double")


def unpivot_text_features(
    df: DataFrame, features: Sequence[Feature], *keep_cols: str
) -> DataFrame:
    """Unpivot text features to ``keep_cols``, ``feature_no`` and a nullable string ``value``."""
    return _cells(df, get_text_features(features), keep_cols, "string")


def unpivot_categories(
    df: DataFrame, features: Sequence[Feature], *keep_cols: str
) -> DataFrame:
    """Unpivot text features to ``keep_cols``, ``feature_no`` and a non-null ``category``."""
    category = F.coalesce("value", F.lit(MISSING_CATEGORY)).alias("category")
    return unpivot_text_features(df, features, *keep_cols).select(
        *keep_cols, "feature_no", category
    )


def _cells(
    df: DataFrame,
    features: Sequence[Feature],
    keep_cols: Sequence[str],
    value_type: str,
) -> DataFrame:
    quoted_cols = [quoted(name) for name in keep_cols]
    if not features:
        return df.filter("false").selectExpr(
            *quoted_cols, "0 feature_no", f"{value_type}(NULL) value"
        )
    batch_dfs = []
    for batch in batched(features, COLUMNS_PER_SCAN):
        values_sql = ", ".join(feature.value_sql for feature in batch)
        indices_sql = ", ".join(str(feature.no) for feature in batch)
        exploded_df = df.selectExpr(
            *quoted_cols, f"posexplode(array({values_sql})) AS (place, value)"
        )
        batch_dfs.append(
            exploded_df.selectExpr(
                *quoted_cols, f"array({indices_sql})[place] AS feature_no", "value"
            )
        )
    return union_by_name(batch_dfs)


def lookup_by_feature(values: dict[Feature, object], value_type: str) -> Column:
    """Look up the literal for each row's ``feature_no``, returning null for unmapped features."""
    values_by_index = {feature.no: value for feature, value in values.items()}
    lookup_table = [
        values_by_index.get(i) for i in range(max(values_by_index, default=-1) + 1)
    ]
    return F.get(constant_array(lookup_table, value_type), F.col("feature_no"))


def feature_name(features: Sequence[Feature]) -> Column:
    names = {feature: feature.name for feature in features}
    return lookup_by_feature(names, "string").alias("feature_name")


def reindex_by_feature(
    stats_df: DataFrame, features: Sequence[Feature], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Add feature names to ``stats_df`` (one row per ``feature_no``) and rows for absent features.

    Added rows have 0 in ``count_cols`` and null for the other statistics. The broadcast stays
    small because the schema bounds the number of features.
    """
    feature_rows = [{"feature_no": feature.no} for feature in features]
    all_features_df = create_literal_df(
        stats_df.sparkSession, feature_rows, "feature_no int"
    )
    return (
        all_features_df.join(F.broadcast(stats_df), "feature_no", "left")
        .fillna(0, list(count_cols))
        .select(feature_name(features), "*")
    )
