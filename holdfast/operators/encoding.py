"""Ordinal encoding of text features and assembly of numeric feature arrays."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features import (
    ID_COL,
    UNSEEN_CATEGORY_CODE,
    Feature,
    require_columns,
    get_text_features,
)
from holdfast.functions.values import constant_array, quoted, nan_to_null_exprs
from holdfast.operators import joins
from holdfast.operators.cells import unpivot_categories, feature_name
from holdfast.operators.frames import without_whole_stage_codegen, unique_column_name
from holdfast.operators.profiling import FeatureStats
from holdfast.operators.ranges import running_counts
from holdfast.workspace import checkpoint

SHORT_LIST_BYTES = 16 * 1024


def category_dictionary(customers: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Assign 0-based codes to each text feature's categories, in Unicode code point order."""
    agg_exprs = {"row_count": F.count("*"), "categories": F.lit(1)}
    unpivoted = unpivot_categories(customers, features)
    cumulative = running_counts(
        unpivoted, ["feature_no"], "category", agg_exprs, read_once=True
    )
    code = (F.col("categories_so_far") - 1).cast("int")
    return cumulative.select(
        feature_name(features), "category", code.alias("code"), "row_count"
    )


@dataclass(frozen=True)
class Slot:
    """One feature array element: a category code, or a number with a fill value for nulls."""

    feature: Feature
    stand_in: float | None = None

    @classmethod
    def low(cls, feature: Feature, extent: FeatureStats) -> "Slot":
        return cls(feature, extent.minimum - 1)

    @classmethod
    def high(cls, feature: Feature, extent: FeatureStats) -> "Slot":
        return cls(feature, extent.maximum + 1)


def assemble_feature_array(encoded: DataFrame, slots: Sequence[Slot]) -> Column:
    """Assemble the slots into an array of doubles. Text features must already be encoded."""
    column_exprs = nan_to_null_exprs(encoded)
    values = []
    for slot in slots:
        value = f"double({column_exprs[slot.feature.name]})"
        values.append(
            value if slot.stand_in is None else f"coalesce({value}, {slot.stand_in!r}D)"
        )
    return F.expr(f"CAST(array({', '.join(values)}) AS array<double>)")


def build_missing_aware_slots(
    feature_stats: Mapping[Feature, FeatureStats],
) -> list[Slot]:
    """Build slots that let each tree split learn a default direction for missing values.

    A numeric feature with missing values gets two slots, filled below its minimum and above its
    maximum. Splitting on the first sends them left and on the second right, so no imputation is
    needed. If a feature had no missing values in training, any seen at scoring time go left.
    """
    slots = []
    for feature, stats in feature_stats.items():
        if feature.is_text:
            slots.append(Slot(feature))
            continue
        slots.append(Slot.low(feature, stats))
        if stats.missing_count:
            slots.append(Slot.high(feature, stats))
    return slots


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes text features using a category dictionary of any size."""

    texts: Sequence[Feature]
    dictionary: DataFrame

    @classmethod
    def fit(cls, customers: DataFrame, features: Sequence[Feature]) -> "OrdinalEncoder":
        return cls(
            get_text_features(features),
            checkpoint(category_dictionary(customers, features)),
        )

    def encode(self, customers: DataFrame) -> DataFrame:
        """Replace each text feature with its ordinal code, preserving all rows and other columns.

        Small category lists are looked up in an array literal; larger ones use a join.
        """
        require_columns(customers, (f.name for f in self.texts), "The table to encode")
        df, codes = customers, {}
        for feature in self.texts:
            name = feature.name
            category = F.expr(feature.category_sql)
            if name in self._short_lists:
                category_array = constant_array(self._short_lists[name], "string")
                codes[name] = (F.array_position(category_array, category) - 1).cast(
                    "int"
                )
            else:
                join_key = f"_text{feature.no}"
                code_col = f"_code{feature.no}"
                lookup = self.dictionary.filter(
                    F.col("feature_name") == name
                ).selectExpr(f"category AS {join_key}", f"code AS {code_col}")
                df = joins.lookup_join(
                    df.withColumn(join_key, category),
                    lookup,
                    join_key,
                    self._sizes[name],
                )
                codes[name] = F.coalesce(code_col, F.lit(UNSEEN_CATEGORY_CODE))
        return df.withColumns(codes).selectExpr(*map(quoted, customers.columns))

    def encode_slots(
        self,
        customers: DataFrame,
        slots: Sequence[Slot],
        name: str,
        *passthrough_cols: str,
    ) -> DataFrame:
        """Encode raw rows and return ``passthrough_cols`` plus the feature array as ``name``.

        Adjacent numeric slots are packed into arrays first, so the dictionary joins carry a few
        columns instead of every feature and their generated code stays small enough to compile.
        """
        numeric_arrays = []
        segments = [assemble_feature_array(customers, [])]
        for is_text, group in groupby(slots, lambda slot: slot.feature.is_text):
            values = assemble_feature_array(customers, list(group))
            if is_text:
                segments.append(values)
            else:
                segments.append(
                    unique_column_name(f"numbers{len(numeric_arrays)}", customers)
                )
                numeric_arrays.append(
                    without_whole_stage_codegen(values).alias(segments[-1])
                )
        required_cols = {*passthrough_cols, *(feature.name for feature in self.texts)}
        unused_cols = (
            column for column in customers.columns if column not in required_cols
        )
        encoded = self.encode(customers.select("*", *numeric_arrays).drop(*unused_cols))
        return encoded.select(*passthrough_cols, F.concat(*segments).alias(name))

    def common_codes(self, min_share: float) -> dict[str, list[int]]:
        """Return each feature's codes that cover at least ``min_share`` of the rows.

        There are at most ``1 / min_share`` such codes per feature.
        """
        total_count = self.dictionary.agg(F.sum("row_count")).scalar()
        frequent = self.dictionary.filter(
            F.col("row_count") * len(self.texts) >= min_share * total_count
        )
        codes = {feature.name: [] for feature in self.texts}
        for name, code in sorted(frequent.select("feature_name", "code").collect()):
            codes[name].append(code)
        return codes

    @cached_property
    def _sizes(self) -> dict[str, int]:
        """Estimated size in bytes of each feature's categories."""
        size_bytes = F.sum(F.octet_length("category") + joins.ROW_OVERHEAD_BYTES)
        sizes = dict(self.dictionary.groupBy("feature_name").agg(size_bytes).collect())
        return {feature.name: sizes.get(feature.name, 0) for feature in self.texts}

    @cached_property
    def _short_lists(self) -> dict[str, list[str]]:
        """Categories in code order, for features whose dictionary is small enough to inline."""
        categories = {
            name: [] for name, size in self._sizes.items() if size <= SHORT_LIST_BYTES
        }
        entries = self.dictionary.filter(
            F.col("feature_name").isin(list(categories))
        ).collect()
        for entry in sorted(entries, key=lambda entry: entry.code):
            categories[entry.feature_name].append(entry.category)
        return categories


def unseen_categories(
    labelled: DataFrame, scoring: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Return categories in ``scoring`` but not in ``labelled``, with row and customer counts."""
    key = F.struct("feature_no", "category").alias("key")
    observed, known = (
        unpivot_categories(df, features).distinct() for df in (scoring, labelled)
    )
    unseen = observed.join(known, observed.columns, "left_anti").select(
        key, F.lit(True).alias("is_unseen")
    )
    unseen = checkpoint(unseen)
    affected = {row[0] for row in unseen.select("key.feature_no").distinct().collect()}
    unpivoted = unpivot_categories(
        scoring, [f for f in features if f.no in affected], ID_COL
    ).select("*", key)
    return (
        joins.lookup_join(unpivoted, unseen, "key", joins.estimate_size_bytes(unseen))
        .filter("is_unseen")
        .groupBy(feature_name(features), "category")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct(ID_COL).alias("customers")
        )
        .withColumn(
            "row_share", F.col("row_count") / scoring.agg(F.count("*")).scalar()
        )
    )
