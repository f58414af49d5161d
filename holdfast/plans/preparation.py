"""Jobs that preprocess the customer extracts: cleaning, encoding and fold assignment."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.features import (
    ID_COL,
    LABEL_COL,
    infer_features,
    get_numeric_features,
    require_columns,
    get_text_features,
)
from holdfast.functions.values import quoted
from holdfast.operators import encoding, folds, profiling
from holdfast.operators.customers import union_extracts
from holdfast.operators.encoding import OrdinalEncoder, Slot, assemble_feature_array
from holdfast.operators.frames import create_literal_df
from holdfast.sources.sinks import Output
from holdfast.sources.tables import Tables


def feature_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify features as constant, categorical or numeric.

    Writes both extracts without the constant features, determined from the labelled extract only.
    """
    tables = Tables(spark, data_dir)
    output = Output.of(spark, output_dir, "feature_roles")
    feature_names = [feature.name for feature in infer_features(tables.labelled)]
    require_columns(tables.scoring, feature_names, "The scoring table")
    roles = output.table("feature_roles", profiling.feature_roles(tables.labelled))
    constant_cols = [
        row.feature_name for row in roles.filter("feature_role = 'constant'").collect()
    ]
    output.table("labelled_customers", tables.labelled.drop(*constant_cols))
    output.table("scoring_customers", tables.scoring.drop(*constant_cols))
    return roles


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table of ordinal codes for non-constant text features, for later scoring."""
    labelled = Tables(spark, data_dir).labelled
    non_constant_features = list(
        profiling.get_non_constant_feature_stats(
            labelled, get_text_features(infer_features(labelled))
        )
    )
    output = Output.of(spark, output_dir, "category_dictionary")
    return output.table(
        "categories", encoding.category_dictionary(labelled, non_constant_features)
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the text features of the scoring extract.

    The encoder is fitted on the labelled extract; unseen categories map to -1.
    """
    tables = Tables(spark, data_dir)
    encoder = OrdinalEncoder.fit(tables.labelled, infer_features(tables.labelled))
    return encoder.encode(tables.scoring).select(
        ID_COL, *(quoted(f.name) for f in encoder.texts)
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scoring categories unseen in training and count the affected rows and customers."""
    tables = Tables(spark, data_dir)
    return encoding.unseen_categories(
        tables.labelled, tables.scoring, infer_features(tables.labelled)
    )


def encoded_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine both extracts into one numeric feature matrix.

    Drops constant features, ordinal-encodes text features and keeps missing values as null.
    """
    tables = Tables(spark, data_dir)
    output = Output.of(spark, output_dir, "encoded_feature_matrix")
    combined_df = union_extracts(tables.labelled, tables.scoring)
    non_constant_features = list(
        profiling.get_non_constant_feature_stats(
            tables.labelled, infer_features(tables.labelled)
        )
    )
    feature_name_rows = [
        {"place": index, "feature_name": f.name}
        for index, f in enumerate(non_constant_features)
    ]
    output.table(
        "feature_names",
        create_literal_df(spark, feature_name_rows, "place int, feature_name string"),
    )
    encoded_df = OrdinalEncoder.fit(tables.labelled, non_constant_features).encode(
        combined_df
    )
    features_col = assemble_feature_array(
        encoded_df, [Slot(feature) for feature in non_constant_features]
    ).alias("features")
    return output.table(
        "matrix",
        encoded_df.select("dataset", ID_COL, LABEL_COL, features_col),
        ["dataset"],
    )


def missing_dual_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build low- and high-imputed copies of each non-constant numeric feature with missing values.

    This lets trees route missing values to either side of a split.
    """
    tables = Tables(spark, data_dir)
    combined_df = union_extracts(tables.labelled, tables.scoring)
    labelled_stats = profiling.get_non_constant_feature_stats(
        tables.labelled, get_numeric_features(infer_features(tables.labelled))
    )
    complete_features = [
        feature for feature, stats in labelled_stats.items() if not stats.missing_count
    ]
    missingness_stats = labelled_stats | profiling.extents(
        tables.scoring, complete_features
    )
    features_to_impute = [
        (f, stats)
        for f, stats in labelled_stats.items()
        if missingness_stats[f].missing_count
    ]
    return combined_df.select(
        "dataset",
        ID_COL,
        assemble_feature_array(
            combined_df, [Slot.low(*pair) for pair in features_to_impute]
        ).alias("low_values"),
        assemble_feature_array(
            combined_df, [Slot.high(*pair) for pair in features_to_impute]
        ).alias("high_values"),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the five shuffled, stratified folds used by all cross-validation jobs."""
    return folds.with_folds(Tables(spark, data_dir).labelled.select(ID_COL, LABEL_COL))
