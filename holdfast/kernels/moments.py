"""Compute moments for every pair of columns, using pairwise-complete rows."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PER_COLUMN_STATS = ("mean", "squares", "lowest", "highest")


class Moments(NamedTuple):
    """Pairwise statistics: entry [i, j] describes column i over rows where i and j are non-null.

    ``squares`` and ``products`` are centred on each pair's own means, to avoid losing precision
    to a large mean or to outliers in other rows.
    """

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Moments":
        """Compute a batch's moments, processing columns with the same null mask together."""
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        valid_mask, cols_by_mask = ~np.isnan(values), {}
        for idx in np.flatnonzero(valid_mask.any(axis=1)):
            cols_by_mask.setdefault(valid_mask[idx].tobytes(), []).append(idx)
        shape = len(values), len(values)
        moments = cls(*np.zeros((4, *shape)), *np.full((2, *shape), np.nan))
        for cols in cols_by_mask.values():
            subset = values[:, valid_mask[cols[0]]]
            counts = np.count_nonzero(~np.isnan(subset), axis=1, keepdims=True)
            mean = np.nansum(subset, axis=1, keepdims=True) / np.maximum(counts, 1)
            deviations = np.where(np.isnan(subset), 0, subset - mean)
            moments.rows[:, cols], moments.mean[:, cols] = counts, mean
            moments.squares[:, cols] = np.square(deviations).sum(axis=1, keepdims=True)
            # Deviations sum to 0, so the other column can be centred on any point near its values.
            centred = subset[cols] - np.median(subset[cols], axis=1, keepdims=True)
            moments.products[:, cols] = deviations @ centred.T
            moments.lowest[:, cols] = np.fmin.reduce(subset, axis=1, keepdims=True)
            moments.highest[:, cols] = np.fmax.reduce(subset, axis=1, keepdims=True)
        return moments

    def merged(self, other: "Moments") -> "Moments":
        counts = self.rows + other.rows
        delta = other.mean - self.mean
        weight = other.rows / np.maximum(counts, 1)
        return Moments(
            counts,
            self.mean + weight * delta,
            self.squares + other.squares + self.rows * weight * delta * delta,
            self.products + other.products + self.rows * weight * delta * delta.T,
            np.fmin(self.lowest, other.lowest),
            np.fmax(self.highest, other.highest),
        )


def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's batches into one row of moments per column pair ``a`` < ``b``."""
    batch_moments = (Moments.of(batch) for batch in batches if batch.num_rows)
    if (first := next(batch_moments, None)) is None:
        return
    total = reduce(Moments.merged, batch_moments, first)
    a, b = np.triu_indices(len(total.rows), 1)
    columns = {"a": a, "b": b, "pair_rows": total.rows[a, b].astype(np.int64)}
    columns["products"] = total.products[a, b]
    for name in PER_COLUMN_STATS:
        stats = getattr(total, name)
        columns |= {f"{name}_a": stats[a, b], f"{name}_b": stats[b, a]}
    yield pa.record_batch(columns)
