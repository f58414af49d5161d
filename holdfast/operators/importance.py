"""Feature importance rankings. All results have at most one row per feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import ratio_or_zero
from holdfast.operators.frames import with_row_number

TOP_DRIVERS = 10
LEADING_RANKS = 2
MAJOR_IMPORTANCE = 0.10


def rank_by_gain(gains: DataFrame) -> DataFrame:
    """Normalise each feature's ``gain`` into ``importance`` and add ``importance_rank``."""
    total_gain = gains.agg(F.sum("gain")).scalar()
    normalised = gains.withColumn(
        "importance", ratio_or_zero(F.col("gain"), total_gain)
    ).drop("gain")
    return with_row_number(
        normalised, "importance_rank", -F.col("importance"), F.col("feature_name")
    )


def compute_gain_importance(model_nodes: DataFrame) -> DataFrame:
    """Rank the features of a stored model by the mean gain of their ``splits``."""
    return rank_by_gain(
        model_nodes.filter("feature_name IS NOT NULL")
        .groupBy("feature_name")
        .agg(F.count("*").alias("splits"), F.avg("split_gain").alias("gain"))
    )


def select_top_drivers(ranked: DataFrame, top_n: int = TOP_DRIVERS) -> DataFrame:
    """Return the ``top_n`` features with ``driver_rank`` and flags for highlighting report bars."""
    return (
        ranked.withColumnRenamed("importance_rank", "driver_rank")
        .filter(F.col("driver_rank") <= top_n)
        .withColumn("is_leading", F.col("driver_rank") <= LEADING_RANKS)
        .withColumn("is_major", F.col("importance") >= MAJOR_IMPORTANCE)
    )


def with_catalog(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``readable_label`` (default: feature name) and ``feature_group`` (default: 'unlisted')."""
    return (
        ranked.join(catalog, "feature_name", "left")
        .withColumn("readable_label", F.coalesce("readable_label", "feature_name"))
        .fillna("unlisted", "feature_group")
    )


def by_group(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the total importance and top feature of each feature group (banking domain)."""
    return (
        with_catalog(ranked, catalog)
        .groupBy("feature_group")
        .agg(
            F.count("*").cast("int").alias("features_used"),
            F.sum("splits").alias("splits"),
            F.sum("importance").alias("importance"),
            F.min_by("feature_name", "importance_rank").alias("top_feature"),
        )
    )
