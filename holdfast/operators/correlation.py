"""Pearson correlations between numeric features, with pairwise deletion of missing values."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.features import infer_features, get_numeric_features
from holdfast.kernels.moments import PER_COLUMN_STATS, pair_moments
from holdfast.operators.frames import create_literal_df


def pairwise_correlations(customers: DataFrame) -> DataFrame:
    """Compute ``pair_rows`` and ``correlation`` per numeric feature pair where both are non-null.

    The correlation is null unless both features vary over those rows. Each task pre-aggregates
    with matrix products and shuffles one row per pair, so the schema bounds all work after the scan.
    """
    features = sorted(
        get_numeric_features(infer_features(customers)),
        key=lambda feature: feature.name,
    )
    values_df = customers.selectExpr(*(f"{f.value_sql} AS _{f.no}" for f in features))
    stats_fields = ", ".join(
        f"{name}_{side} double" for name in PER_COLUMN_STATS for side in "ab"
    )
    moments_schema = f"a long, b long, pair_rows long, products double, {stats_fields}"
    moments_df = values_df.mapInArrow(pair_moments, moments_schema)

    row_count = F.col("pair_rows")
    pair_window = Window.partitionBy("a", "b")
    for side in "ab":
        partial_mean = F.col(f"mean_{side}")
        global_mean = F.try_divide(
            F.sum(row_count * partial_mean).over(pair_window),
            F.sum(row_count).over(pair_window),
        )
        moments_df = moments_df.withColumn(f"shift_{side}", partial_mean - global_mean)

    def merge_moments(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment_col)
            + row_count * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        )

    denominator = F.sqrt(merge_moments("squares_a", "a", "a")) * F.sqrt(
        merge_moments("squares_b", "b", "b")
    )
    raw_corr = F.try_divide(merge_moments("products", "a", "b"), denominator)
    both_vary = F.expr(
        "min(lowest_a) < max(highest_a) AND min(lowest_b) < max(highest_b)"
    )
    correlations_df = moments_df.groupBy("a", "b").agg(
        F.sum(row_count).alias("pair_rows"),
        F.when(both_vary, raw_corr / F.greatest(F.abs(raw_corr), F.lit(1.0))).alias(
            "correlation"
        ),
    )
    pairs = [
        {"a": a, "b": b, "feature_a": feature_a.name, "feature_b": feature_b.name}
        for (a, feature_a), (b, feature_b) in combinations(enumerate(features), 2)
    ]
    pairs_schema = "a long, b long, feature_a string, feature_b string"
    all_pairs_df = create_literal_df(customers.sparkSession, pairs, pairs_schema)
    return (
        all_pairs_df.join(correlations_df, ["a", "b"], "left")
        .fillna(0, "pair_rows")
        .drop("a", "b")
    )
