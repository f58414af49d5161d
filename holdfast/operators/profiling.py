"""Column profiling for customer tables: missing values, ranges, cardinalities and percentiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.features import (
    ID_COL,
    LABEL_COL,
    Feature,
    infer_features,
    get_numeric_features,
    get_text_features,
)
from holdfast.functions import csv_fields
from holdfast.operators.cells import (
    COLUMNS_PER_SCAN,
    feature_name,
    reindex_by_feature,
    unpivot_numeric_features,
    unpivot_text_features,
)
from holdfast.operators.frames import union_by_name
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.ranges import running_counts


@dataclass(frozen=True)
class FeatureStats:
    """Feature statistics needed for training. Text features have no minimum or maximum."""

    missing_count: int = 0
    varies: bool = False
    minimum: float | None = None
    maximum: float | None = None


def extents(
    customers: DataFrame, features: Sequence[Feature]
) -> dict[Feature, FeatureStats]:
    """Compute all ``FeatureStats`` in one pass, shuffling one row per task and column batch.

    A feature varies if its minimum is below its maximum, so no distinct count is needed. Strings
    are compared by a 64-bit hash, because Spark uses sort-based aggregation for a string minimum.
    """
    if not features:
        return {}
    stats = union_by_name(
        customers.selectExpr(
            f"array({', '.join(map(_feature_stats_sql, batch))}) AS extents"
        )
        for batch in batched(features, COLUMNS_PER_SCAN)
    )
    stats_by_index = {
        index: FeatureStats(*values)
        for row in stats.collect()
        for index, *values in row.extents
    }
    return {feature: stats_by_index[feature.no] for feature in features}


def _feature_stats_sql(feature: Feature) -> str:
    """Build a SQL aggregate that returns the feature index and its ``FeatureStats`` fields."""
    value = feature.value_sql
    comparison_key = (
        f"nvl2({value}, xxhash64({value}), NULL)" if feature.is_text else value
    )
    min_sql = f"min({comparison_key})"
    max_sql = f"max({comparison_key})"
    minimum, maximum = ["double(NULL)"] * 2 if feature.is_text else [min_sql, max_sql]
    return (
        f"struct({feature.no} AS no, count(*) - count({value}) AS missing_count, "
        f"coalesce({min_sql} < {max_sql}, false) AS varies, "
        f"{minimum} AS minimum, {maximum} AS maximum)"
    )


def get_non_constant_feature_stats(
    customers: DataFrame, features: Sequence[Feature]
) -> dict[Feature, FeatureStats]:
    """Return ``FeatureStats`` for the features that have at least two distinct values."""
    return {
        f: stats for f, stats in extents(customers, features).items() if stats.varies
    }


def _unpivot_by_type(
    customers: DataFrame, features: Sequence[Feature]
) -> list[DataFrame]:
    return [
        unpivot_numeric_features(customers, features),
        unpivot_text_features(customers, features),
    ]


def _aggregate_by_feature(
    customers: DataFrame, features: Sequence[Feature], *agg_exprs: Column
) -> DataFrame:
    return union_by_name(
        df.groupBy("feature_no").agg(*agg_exprs)
        for df in _unpivot_by_type(customers, features)
    )


def feature_roles(customers: DataFrame) -> DataFrame:
    """Return each feature's exact distinct count, role and position among non-constant features."""
    features = infer_features(customers)
    distinct = union_by_name(
        unpivoted.filter("value IS NOT NULL").distinct().select("feature_no")
        for unpivoted in _unpivot_by_type(customers, features)
    )
    distinct_counts = distinct.groupBy("feature_no").agg(
        F.count("*").alias("distinct_values")
    )
    varies = F.col("distinct_values") > 1
    is_text = F.col("feature_no").isin(
        [feature.no for feature in get_text_features(features)]
    )
    role = F.when(~varies, "constant").when(is_text, "categorical").otherwise("numeric")
    position = F.row_number().over(Window.partitionBy(varies).orderBy("feature_no"))
    return reindex_by_feature(distinct_counts, features, ["distinct_values"]).select(
        "feature_name",
        "distinct_values",
        role.alias("feature_role"),
        F.when(varies, position).alias("kept_no"),
    )


def null_profile(customers: DataFrame) -> DataFrame:
    """Return the count and fraction of missing values per feature."""
    features = infer_features(customers)
    non_null_counts_sql = ", ".join(
        f"count({feature.value_sql})" for feature in features
    )
    counts = customers.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS present"
    )
    missing_count = F.col("row_count") - F.col("present")
    return counts.selectExpr(
        "row_count", "posexplode(present) AS (feature_no, present)"
    ).select(
        feature_name(features),
        "row_count",
        missing_count.alias("missing_count"),
        F.try_divide(missing_count, "row_count").alias("missing_share"),
    )


def numeric_profile(customers: DataFrame) -> DataFrame:
    """Return the count, min, max, mean and population standard deviation per numeric feature."""
    features = get_numeric_features(infer_features(customers))
    stats = (
        unpivot_numeric_features(customers, features)
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            # Rounding error from merging partial moments can give a constant feature nonzero stddev.
            F.expr("IF(min(value) = max(value), 0, stddev_pop(value)) AS std_value"),
        )
    )
    return reindex_by_feature(stats, features, ["value_count"]).drop("feature_no")


def exact_percentile(customers: DataFrame, name: str, percentile: int) -> float | None:
    """Return a feature's nearest-rank percentile: the value at rank ``ceil(n * percentile / 100)``."""
    matching_features = [
        feature for feature in infer_features(customers) if feature.name == name
    ]
    unpivoted = unpivot_numeric_features(customers, matching_features)
    quantiles = exact_quantiles(unpivoted, ["feature_no"], "value", 100, [percentile])
    return quantiles.agg(F.min("value")).first()[0]


def cumulative_value_counts(
    customers: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Return each numeric feature's value counts ``n``, with running totals by ascending value."""
    unpivoted = unpivot_numeric_features(customers, features).filter(
        "value IS NOT NULL"
    )
    is_multi_feature = len(features) > 1
    return running_counts(
        unpivoted,
        ["feature_no"],
        "value",
        {"n": F.count("*")},
        read_once=is_multi_feature,
    )


def approx_distinct_profile(customers: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the cardinality of every column, including id and label, with HyperLogLog sketches.

    With 14 bits the standard error is 0.8%. ``is_constant`` does not depend on the estimate.
    """
    text_cols = {ID_COL} | {
        feature.name for feature in get_text_features(infer_features(customers))
    }
    columns = [
        Feature(i, name, name in text_cols) for i, name in enumerate(customers.columns)
    ]
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    stats = _aggregate_by_feature(
        customers,
        columns,
        F.count("value").alias("value_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, sketch_bits)).alias(
            "approx_distinct"
        ),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    return reindex_by_feature(
        stats, columns, ["value_count", "approx_distinct"]
    ).select(
        F.col("feature_name").alias("column_name"),
        "value_count",
        F.least("approx_distinct", "value_count").alias("approx_distinct"),
        (~F.col("varies").eqNullSafe(True)).alias("is_constant"),
    )


def approx_quantiles_by_class(
    customers: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate percentiles per numeric feature and class, with rank error up to ``n / accuracy``."""
    features = infer_features(customers)
    probabilities = [percentile / 100 for percentile in percentiles]
    # Both classes share a group: above 128 groups Spark falls back to sort-based sketch aggregation.
    class_aggs = []
    for label in (0, 1):
        value = F.when(F.col(LABEL_COL) == label, F.col("value"))
        class_aggs.append(
            F.struct(
                F.lit(label).alias(LABEL_COL),
                F.bool_or(F.col(LABEL_COL) == label).alias("occurs"),
                F.count(value).alias("value_count"),
                F.percentile_approx(value, probabilities, accuracy).alias("quantiles"),
            )
        )
    return (
        unpivot_numeric_features(customers, features, LABEL_COL)
        .groupBy("feature_no")
        .agg(F.array(*class_aggs).alias("classes"))
        .select(feature_name(features), F.inline("classes"))
        .filter("occurs")
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .selectExpr(
            "feature_name",
            LABEL_COL,
            "pct",
            "value_count",
            "quantiles[place] quantile_value",
        )
    )


def profile_text_columns(raw_extract: DataFrame) -> DataFrame:
    """Profile each column of an all-string extract: inferred type, missing and distinct counts.

    A column is 'numeric' if all its non-null fields are decimals, which are then compared by value.
    """
    columns = [Feature(i, name, True) for i, name in enumerate(raw_extract.columns)]
    field, frequency = F.col("field"), F.col("count")
    double_value = F.when(csv_fields.is_decimal(field), field.try_cast("double") + 0.0)
    # From 2**53 upwards, distinct integers can round to the same double.
    exact_integer = F.when(
        F.abs(double_value) >= 2**53, field.try_cast("decimal(38,0)")
    )
    value_counts = (
        raw_extract.select(F.posexplode(F.array("*")).alias("feature_no", "field"))
        .groupBy("feature_no", "field")
        .count()
        .withColumns(
            {"number": double_value, "digits": F.coalesce(exact_integer, F.lit(0))}
        )
    )
    stats = value_counts.groupBy("feature_no").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(field.isNull(), frequency)).alias("missing_count"),
        F.sum(F.when(field.contains("\n"), frequency)).alias("multiline_count"),
        F.count(field).alias("texts"),
        F.count("number").alias("numerals"),
        F.count_distinct("number", "digits").alias("numbers"),
        F.max("number").alias("largest"),
    )
    count_cols = ["row_count", "missing_count", "multiline_count"]
    profile = reindex_by_feature(
        stats, columns, [*count_cols, "texts", "numerals", "numbers"]
    )
    return profile.selectExpr(
        "feature_name AS column_name",
        "IF(numerals = texts, 'numeric', 'text') AS column_kind",
        *count_cols,
        "IF(numerals = texts, numbers, texts) AS distinct_values",
        "IF(numerals = texts, largest, NULL) AS max_value",
    )
