"""Jobs that profile the labelled and scoring customer extracts before modelling."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import churn_rates, correlation, customers, drift, profiling
from holdfast.sources.tables import Tables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and rates per feature in both extracts."""
    tables = Tables(spark, data_dir)
    return customers.union_with_dataset_tag(
        *map(profiling.null_profile, (tables.labelled, tables.scoring))
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and standard deviation of each numeric feature in both extracts."""
    tables = Tables(spark, data_dir)
    return customers.union_with_dataset_tag(
        *map(profiling.numeric_profile, (tables.labelled, tables.scoring))
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinalities in the labelled extract to detect constant and ID-like columns."""
    return profiling.approx_distinct_profile(Tables(spark, data_dir).labelled)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each numeric feature, separately for churners and active customers."""
    return profiling.approx_quantiles_by_class(Tables(spark, data_dir).labelled)


def customer_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs, conflicting records and IDs present in both extracts."""
    tables = Tables(spark, data_dir)
    return customers.audit_duplicate_ids(tables.labelled, tables.scoring)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the two extracts."""
    tables = Tables(spark, data_dir)
    return drift.compute_psi(tables.labelled, tables.scoring)


def churn_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by band of open complaints, balance decline and digital logins."""
    return churn_rates.by_band(Tables(spark, data_dir).labelled)


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per category of each text feature, such as segment or branch."""
    return churn_rates.by_category(Tables(spark, data_dir).labelled)


def feature_churn_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric features by churn label to identify churn drivers and label leakage."""
    return churn_rates.compare_features_by_class(Tables(spark, data_dir).labelled)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all numeric features using pairwise-complete rows."""
    return correlation.pairwise_correlations(Tables(spark, data_dir).labelled)
