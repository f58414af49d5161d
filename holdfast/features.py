"""Infer feature columns from a customer table and build SQL expressions for their values."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from holdfast.errors import InputError
from holdfast.functions.values import quoted

ID_COL = "customer_id"
LABEL_COL = "churn"

# Placeholder category for missing text, and the code for categories not seen during training.
MISSING_CATEGORY = "nan"
UNSEEN_CATEGORY_CODE = -1


@dataclass(frozen=True)
class Feature:
    """A feature column; ``no`` is its zero-based index among the table's features.

    Expressions are SQL strings because, for a hundred columns, these are much faster to pass to
    Spark than a tree of ``Column`` objects.
    """

    no: int
    name: str
    is_text: bool

    @property
    def value_sql(self) -> str:
        """SQL that casts the column to string or double, with missing values as null."""
        if self.is_text:
            return f"CAST({quoted(self.name)} AS STRING)"
        return f"nanvl(CAST({quoted(self.name)} AS DOUBLE), NULL)"

    @property
    def category_sql(self) -> str:
        """SQL for a text feature, with nulls replaced by ``MISSING_CATEGORY``."""
        return f"coalesce({self.value_sql}, '{MISSING_CATEGORY}')"


def infer_features(customers_df: DataFrame) -> list[Feature]:
    """Return all columns except id and label as features. Booleans are numeric, dates are text."""
    fields = [
        field for field in customers_df.schema if field.name not in (ID_COL, LABEL_COL)
    ]
    return [
        Feature(
            idx, field.name, not isinstance(field.dataType, (NumericType, BooleanType))
        )
        for idx, field in enumerate(fields)
    ]


def get_numeric_features(features: Iterable[Feature]) -> list[Feature]:
    return [feature for feature in features if not feature.is_text]


def get_text_features(features: Iterable[Feature]) -> list[Feature]:
    return [feature for feature in features if feature.is_text]


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ``InputError``, naming ``dataset_name``, if ``df`` is missing any required column."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise InputError(f"{dataset_name} lacks the columns {', '.join(missing_cols)}.")
