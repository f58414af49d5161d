"""Convert customer rows into MLlib feature vectors."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import ModelFitError
from holdfast.features import (
    Feature,
    infer_features,
    get_numeric_features,
    require_columns,
    get_text_features,
)
from holdfast.functions.values import quoted
from holdfast.operators.encoding import (
    OrdinalEncoder,
    Slot,
    assemble_feature_array,
    build_missing_aware_slots,
)
from holdfast.operators.frames import create_literal_df
from holdfast.operators.profiling import FeatureStats, get_non_constant_feature_stats
from holdfast.sources.sinks import Output
from holdfast.sources.tables import load

TREE_FEATURES_COL = "_tree_input"
LINEAR_FEATURES_COL = "_linear_input"

COMMON_CATEGORY_SHARE = 0.02
_FEATURE_SCHEMA = (
    "no int, name string, is_text boolean, "
    "extent struct<missing_count bigint, varies boolean, minimum double, maximum double>"
)


def assemble_feature_vector(
    encoded_df: DataFrame, slots: Sequence[Slot], output_col: str = TREE_FEATURES_COL
) -> Column:
    return array_to_vector(assemble_feature_array(encoded_df, slots)).alias(output_col)


@dataclass(frozen=True)
class Vectorizer:
    """Builds feature vectors from the non-constant features, their ranges and category encodings.

    None of this depends on the label, so it is fitted once on all rows and shared across folds.
    """

    extents: Mapping[Feature, FeatureStats]
    encoder: OrdinalEncoder

    @classmethod
    def fit(cls, labelled: DataFrame) -> "Vectorizer":
        feature_stats = get_non_constant_feature_stats(
            labelled, infer_features(labelled)
        )
        if not feature_stats:
            raise ModelFitError(
                "No feature varies in the labelled rows, so there is nothing to learn."
            )
        return cls(feature_stats, OrdinalEncoder.fit(labelled, list(feature_stats)))

    @property
    def slots(self) -> list[Slot]:
        return build_missing_aware_slots(self.extents)

    def encode(self, customers: DataFrame) -> DataFrame:
        self._require_features(customers)
        return self.encoder.encode(customers)

    def transform(self, customers: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the ``TREE_FEATURES_COL`` vector for each row."""
        self._require_features(customers)
        encoded_df = self.encoder.encode_slots(
            customers, self.slots, TREE_FEATURES_COL, *keep_cols
        )
        return encoded_df.withColumn(
            TREE_FEATURES_COL, array_to_vector(F.col(TREE_FEATURES_COL))
        )

    def linear_vector(
        self, encoded_df: DataFrame, without: Collection[str] = ()
    ) -> Column:
        """Build the ``LINEAR_FEATURES_COL`` vector, excluding the features named in ``without``.

        Linear models handle ordinal codes, long tails and sentinel values poorly. Numeric features
        are therefore asinh-scaled, nulls are imputed with 0 and given a missing indicator, and
        frequent categories are one-hot encoded.
        """
        features = [feature for feature in self.extents if feature.name not in without]
        imputed_values = assemble_feature_array(
            encoded_df,
            [Slot(feature, 0.0) for feature in get_numeric_features(features)],
        )
        nullable_slots = [
            Slot(f)
            for f in get_numeric_features(features)
            if self.extents[f].missing_count
        ]
        common_codes = self.encoder.common_codes(COMMON_CATEGORY_SHARE)
        one_hot_sql = ", ".join(
            f"{quoted(f.name)} = {code}"
            for f in get_text_features(features)
            for code in common_codes[f.name]
        )
        values = F.concat(
            F.transform(imputed_values, lambda value: F.asinh(value)),
            F.transform(
                assemble_feature_array(encoded_df, nullable_slots),
                lambda value: value.isNull().cast("double"),
            ),
            F.expr(f"CAST(array({one_hot_sql}) AS array<double>)"),
        )
        return array_to_vector(values).alias(LINEAR_FEATURES_COL)

    def save(self, output: Output) -> None:
        feature_rows = [
            asdict(f) | {"extent": asdict(stats)} for f, stats in self.extents.items()
        ]
        categories_df = self.encoder.dictionary
        output.table(
            "features",
            create_literal_df(
                categories_df.sparkSession, feature_rows, _FEATURE_SCHEMA
            ),
        )
        output.table("categories", categories_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vectorizer":
        feature_rows = load(spark.read.format("parquet"), f"{path}/features").collect()
        feature_stats = {
            Feature(row.no, row.name, row.is_text): FeatureStats(**row.extent.asDict())
            for row in sorted(feature_rows, key=lambda row: row.no)
        }
        categories_df = load(spark.read.format("parquet"), f"{path}/categories")
        return cls(
            feature_stats,
            OrdinalEncoder(get_text_features(feature_stats), categories_df),
        )

    def _require_features(self, customers: DataFrame) -> None:
        require_columns(
            customers, (feature.name for feature in self.extents), "The model's input"
        )
