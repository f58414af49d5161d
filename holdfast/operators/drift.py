"""Feature drift detection between training and scoring data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.features import Feature, infer_features, require_columns
from holdfast.operators.cells import (
    reindex_by_feature,
    unpivot_numeric_features,
    lookup_by_feature,
    unpivot_text_features,
)
from holdfast.operators.frames import union_by_name
from holdfast.operators.profiling import FeatureStats, extents
from holdfast.operators.quantiles import exact_quantiles
from holdfast.workspace import checkpoint


def compute_psi(
    labelled: DataFrame,
    scoring: DataFrame,
    num_quantiles: int = 10,
    min_share: float = 0.0001,
) -> DataFrame:
    """Compute the population stability index (PSI) for each feature.

    Numeric features are bucketed by exact quantiles of ``labelled`` and text features by value.
    Missing values get their own bucket.
    """
    features = infer_features(labelled)
    require_columns(
        scoring, (feature.name for feature in features), "The scoring table"
    )
    combined_df = union_by_name(
        [
            labelled.withColumn("is_old", F.lit(True)),
            scoring.withColumn("is_old", F.lit(False)),
        ]
    )
    buckets_df = union_by_name(
        [
            _count_numeric_buckets(combined_df, features, num_quantiles),
            _count_text_buckets(combined_df, features),
        ]
    )
    for count_col, df in (("old", labelled), ("new", scoring)):
        share = F.try_divide(count_col, df.agg(F.count("*")).scalar())
        buckets_df = buckets_df.withColumn(
            count_col, F.greatest(share, F.lit(min_share))
        )
    psi_df = buckets_df.groupBy("feature_no").agg(
        F.count("*").alias("buckets"),
        F.expr("sum((new - old) * ln(new / old)) AS stability_index"),
    )
    return reindex_by_feature(psi_df, features, ["buckets", "stability_index"]).drop(
        "feature_no"
    )


def _count_text_buckets(
    combined_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    return (
        unpivot_text_features(combined_df, features, "is_old")
        .groupBy("feature_no", "value")
        .agg(F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new"))
        .drop("value")
    )


def _count_numeric_buckets(
    combined_df: DataFrame, features: Sequence[Feature], num_quantiles: int
) -> DataFrame:
    """Count rows per bucket, indexed by the number of baseline quantiles below the value."""
    baseline_df = unpivot_numeric_features(combined_df.filter("is_old"), features)
    boundaries = {feature: [] for feature in features}
    quantiles_df = exact_quantiles(
        baseline_df, ["feature_no"], "value", num_quantiles, range(1, num_quantiles)
    )
    for feature_no, _, value in quantiles_df.collect():
        boundaries[features[feature_no]].append(value)
    bucket_sql = " + ".join(
        f"IF(get(cuts, {i}) < value, 1, 0)" for i in range(num_quantiles - 1)
    )
    return (
        unpivot_numeric_features(combined_df, features, "is_old")
        .withColumn("cuts", lookup_by_feature(boundaries, "array<double>"))
        .groupBy("feature_no", F.expr(f"IF(value IS NULL, -1, {bucket_sql}) AS bucket"))
        .agg(F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new"))
        .drop("bucket")
    )


@dataclass(frozen=True)
class Coverage:
    """Numeric ranges and distinct text values observed in the training data."""

    extents: Mapping[Feature, FeatureStats]
    texts: DataFrame

    @classmethod
    def of(cls, labelled: DataFrame) -> "Coverage":
        features = infer_features(labelled)
        categories_df = checkpoint(unpivot_text_features(labelled, features).distinct())
        return cls(extents(labelled, features), categories_df)

    def check(self, customers: DataFrame) -> DataFrame:
        """Count rows, missing values and out-of-range or unseen values for each feature."""
        features = list(self.extents)
        value = F.col("value")
        in_range = value.between(
            lookup_by_feature(
                {f: stats.minimum for f, stats in self.extents.items()}, "double"
            ),
            lookup_by_feature(
                {f: stats.maximum for f, stats in self.extents.items()}, "double"
            ),
        )
        numeric_df = unpivot_numeric_features(customers, features).withColumns(
            {"count": F.lit(1), "is_covered": in_range}
        )
        known_categories_df = self.texts.withColumn("is_covered", F.lit(True))
        join_keys = ["feature_no", "value"]
        text_df = (
            unpivot_text_features(customers, features)
            .groupBy(join_keys)
            .count()
            .join(known_categories_df, join_keys, "left")
        )
        stats_df = union_by_name(
            long_df.groupBy("feature_no").agg(
                F.expr("sum(count) AS row_count"),
                F.expr("sum(IF(value IS NULL, count, 0)) AS missing_count"),
                F.expr("sum(IF(value IS NULL OR is_covered, 0, count)) AS novel_count"),
            )
            for long_df in (numeric_df, text_df)
        )
        count_cols = ["row_count", "missing_count", "novel_count"]
        return reindex_by_feature(stats_df, features, count_cols).drop("feature_no")
