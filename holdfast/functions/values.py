"""Column helpers for missing values, ratios, dates and literals.

Spark distinguishes NaN from null and sorts it above every number. Here NaN always means missing.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(name: str) -> Column:
    return F.nanvl(F.col(name), F.lit(None))


def nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL expression, replacing NaN with null in floating-point columns."""
    return {
        name: (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("double", "float")
            else quoted(name)
        )
        for name, dtype in df.dtypes
    }


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def is_probability(name: str) -> Column:
    """Check whether the column is in [0, 1]. Never true for null or NaN."""
    return F.col(name).between(0.0, 1.0)


def is_above(name: str, threshold: float | None) -> Column:
    """Check ``name > threshold``, excluding NaN, while allowing Parquet predicate pushdown."""
    return (F.col(name) > F.lit(threshold)) & ~F.isnan(name)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def to_utc_date(name: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({quoted(name)})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    return F.date_from_unix_date(F.expr(days).cast("int"))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
