"""Hashed character n-gram counts for a batch of texts."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Approximate number of characters per window, small enough to keep the arrays in the CPU cache.
WINDOW = 1 << 15

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class HashedNgrams:
    """A vectoriser that hashes n-grams of 1 to ``longest`` characters to ``bits`` bits.

    Text is lowercased and padded with a space at each end. Each run of characters that are neither
    Unicode letters nor marks is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def sparse_counts(
        self, texts: Iterable[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield partial counts that sum to the full text-by-bucket count matrix.

        Each item holds text indices, buckets and counts in COO format, ordered by text index.
        """
        codes = rows = np.empty(0, np.uint32)
        for new_codes, new_rows in _iter_code_point_windows(texts):
            # Overlap with the previous window to capture n-grams that span the boundary.
            overlap = min(len(codes), self.longest)
            codes = np.append(
                codes[len(codes) - overlap :], _normalise_code_points(new_codes)
            )
            rows = np.append(rows[len(rows) - overlap :], new_rows)
            is_extra_space = (
                (codes[1:] == _SPACE) & (codes[:-1] == _SPACE) & (rows[1:] == rows[:-1])
            )
            keep_mask = np.append(True, ~is_extra_space)
            codes, rows = codes[keep_mask], rows[keep_mask]
            indices, counts = np.unique(
                self._cells(codes, rows, overlap), return_counts=True
            )
            indices = indices.astype(np.int64)
            yield (indices >> self.bits) + rows[0], indices & (self.buckets - 1), counts

    def _cells(self, codes: np.ndarray, rows: np.ndarray, overlap: int) -> np.ndarray:
        """Return the flat (text, bucket) index of each n-gram that ends after the overlap."""
        index_dtype = np.min_scalar_type((int(rows[-1] - rows[0]) + 1) << self.bits)
        row_offsets = (rows - rows[0]).astype(index_dtype) << self.bits
        indices = []
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for offset in range(self.longest):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[offset:]
            ) * _GOLDEN_RATIO
            is_valid = rows[offset:] == rows[: len(hashes)]
            is_valid[: max(0, overlap - offset)] = False
            indices.append(
                (row_offsets[offset:] | (hashes >> (32 - self.bits)))[is_valid]
            )
        return np.concatenate(indices)


def _iter_code_point_windows(
    texts: Iterable[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield windows of concatenated code points, with the text index of each code point."""

    def build_window() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        return codes, np.array(rows, np.uint32).repeat([len(chunk) for chunk in chunks])

    chunks, rows, size = [], [], 0
    for row, text in enumerate(texts):
        padded = f" {text} "
        for start in range(0, len(padded), WINDOW):
            chunks.append(padded[start : start + WINDOW])
            rows.append(row)
            size += len(chunks[-1])
            if size >= WINDOW:
                yield build_window()
                chunks, rows, size = [], [], 0
    if chunks:
        yield build_window()


def _normalise_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters and marks, and replace every other code point with a space."""
    table = np.full(codes.max() + 1, _SPACE, np.uint32)
    for code in np.flatnonzero(np.bincount(codes)).tolist():
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = ord(chr(code).lower()[0])
    return table[codes]
