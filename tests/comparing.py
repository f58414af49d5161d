"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return repr([_sort_key(item) for item in value])
    return f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = to_sorted_rows(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, to_sorted_rows(expected))


def average_precision(labels, scores) -> float:
    """Return the mean precision, using each churner's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )
