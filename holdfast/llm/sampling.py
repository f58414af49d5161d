"""Deterministic hash-based sampling, independent of file layout and cluster size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def held_out(folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``folds`` is ``fold``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def hash_bucket(num_buckets: int | Column, salt: str, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket below ``num_buckets``. Different salts give independent buckets."""
    return F.pmod(F.xxhash64(F.lit(salt), *keys), F.lit(num_buckets))


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest seeded hashes, ordered by hash.

    ``df`` is counted first, so that a pre-filter can limit the shuffle to about ``size`` rows.
    """
    row_hash = hash_bucket(_HASH_RANGE, f"sample {seed}", *df.columns)
    fraction = min(1.0, (1.1 * size + 1_000) / max(1, df.count()))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE)).orderBy(row_hash).limit(size)
    )
