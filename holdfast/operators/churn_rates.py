"""Churn rate breakdowns by customer feature in the labelled data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.features import (
    LABEL_COL,
    infer_features,
    get_numeric_features,
    require_columns,
)
from holdfast.operators import ranking
from holdfast.operators.cells import (
    unpivot_categories,
    feature_name,
    reindex_by_feature,
    unpivot_numeric_features,
    lookup_by_feature,
)

# Inclusive upper bounds of the 'low' and 'middle' bands for each feature.
BAND_LIMITS = {
    "unresolved_complaint_count": (0, 1),
    "balance_decline_percentage": (0, 15),
    "total_digital_logins": (12, 52),
}


def by_band(
    labelled: DataFrame, limits: Mapping[str, tuple[float, float]] = BAND_LIMITS
) -> DataFrame:
    """Compute churn rate and lift per band (low, middle, high, missing) for the given features."""
    require_columns(labelled, limits, "The labelled table")
    features = [
        feature for feature in infer_features(labelled) if feature.name in limits
    ]
    low_limit, middle_limit = (
        lookup_by_feature({f: limits[f.name][i] for f in features}, "double")
        for i in (0, 1)
    )
    value = F.col("value")
    band = (
        F.when(value.isNull(), "missing")
        .when(value <= low_limit, "low")
        .when(value <= middle_limit, "middle")
        .otherwise("high")
    )
    long_df = unpivot_numeric_features(labelled, features, LABEL_COL).withColumn(
        "band", band
    )
    return _compute_churn_rates(labelled, long_df, "band")


def by_category(labelled: DataFrame) -> DataFrame:
    """Compute churn rate and lift per category for each text feature."""
    return _compute_churn_rates(
        labelled,
        unpivot_categories(labelled, infer_features(labelled), LABEL_COL),
        "category",
    )


def _compute_churn_rates(
    labelled: DataFrame, long_df: DataFrame, group_col: str
) -> DataFrame:
    overall_rate = labelled.agg(F.avg(LABEL_COL)).scalar()
    churn_rate = F.col("churners") / F.col("row_count")
    return (
        long_df.groupBy("feature_no", group_col)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(LABEL_COL) == 1).alias("churners"),
        )
        .select(
            feature_name(infer_features(labelled)),
            group_col,
            "row_count",
            "churners",
            churn_rate.alias("churn_rate"),
            F.try_divide(churn_rate, overall_rate).alias("lift"),
        )
    )


def compare_features_by_class(labelled: DataFrame) -> DataFrame:
    """Compute per-class means and the univariate ROC AUC for each numeric feature."""
    features = get_numeric_features(infer_features(labelled))
    long_df = unpivot_numeric_features(labelled, features, LABEL_COL).filter(
        "value IS NOT NULL"
    )
    stats_df = (
        ranking.cumulative_score_counts(
            long_df, ["feature_no"], "value", read_once=True
        )
        .groupBy("feature_no")
        .agg(
            F.sum("churners").alias("churner_values"),
            F.sum("actives").alias("active_values"),
            F.expr("try_divide(sum(churners * value), sum(churners)) AS churner_mean"),
            F.expr("try_divide(sum(actives * value), sum(actives)) AS active_mean"),
            ranking.roc_auc().alias("feature_auc"),
        )
    )
    count_cols = ["churner_values", "active_values"]
    return reindex_by_feature(stats_df, features, count_cols).drop("feature_no")
