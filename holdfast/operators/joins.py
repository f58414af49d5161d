"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import unique_column_name
from holdfast.session import get_shuffle_partitions
from holdfast.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64

HOT_KEY_ROWS = 20_000
LISTED_HOT_KEYS = 1_000
_HITS_TO_BE_HOT = 20


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys estimated, by sampling, to have at least ``HOT_KEY_ROWS`` rows.

    Small sets are inlined in the query plan; larger ones stay in a DataFrame. They only affect
    partitioning, never results.
    """

    hashes: list[int] | DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Column | str) -> "HotKeys":
        hot_hashes = (
            rows.select(F.xxhash64(key).alias("hash"))
            .sample(min(1.0, _HITS_TO_BE_HOT / HOT_KEY_ROWS), seed=0)
            .groupBy("hash")
            .count()
            .filter(F.col("count") >= _HITS_TO_BE_HOT)
            .select("hash")
        )
        collected = hot_hashes.orderBy("hash").take(LISTED_HOT_KEYS + 1)
        if len(collected) <= LISTED_HOT_KEYS:
            return cls([row.hash for row in collected])
        hot_hashes = checkpoint(hot_hashes)
        return cls(
            F.broadcast(hot_hashes)
            if estimate_size_bytes(hot_hashes) <= MAX_BROADCAST_BYTES
            else hot_hashes
        )

    def __bool__(self) -> bool:
        return isinstance(self.hashes, DataFrame) or bool(self.hashes)

    def mark(self, rows: DataFrame, key: Column | str, name: str) -> DataFrame:
        """Add a new boolean column ``name`` that flags rows with a hot key."""
        if isinstance(self.hashes, list):
            return rows.withColumn(name, F.xxhash64(key).isin(self.hashes))
        joined = rows.join(
            self.hashes.toDF(name), F.xxhash64(key) == F.col(name), "left"
        )
        return joined.withColumn(name, F.col(name).isNotNull())


def salted_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table of any size that has one row per ``key``.

    Hot keys are salted across the shuffle partitions, with their lookup row replicated per salt.
    """
    if rows.isStreaming or not (hot_keys := HotKeys.of(rows, key)):
        return rows.join(lookup, key, "left")
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salt_col = unique_column_name("salt", rows, lookup)
    row_salt = F.when(F.col(salt_col), F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(F.col(salt_col), num_salts - 1).otherwise(0))
    )
    lookup_key = F.col(key).try_cast(rows.schema[key].dataType)
    replicated = hot_keys.mark(lookup, lookup_key, salt_col).withColumn(
        salt_col, all_salts
    )
    salted = hot_keys.mark(rows, key, salt_col).withColumn(salt_col, row_salt)
    return salted.join(replicated, [key, salt_col], "left").drop(salt_col)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size in bytes as the broadcast side of a join."""
    row_size = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_size)).first()[0] or 0


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, size: int | None = None
) -> DataFrame:
    """Left-join a lookup table that has one row per ``key`` and is usually small.

    Uses a broadcast join up to ``MAX_BROADCAST_BYTES`` and a salted shuffle join above that. If
    ``size`` (in bytes) is not given, the lookup table is checkpointed and its size estimated first.
    """
    if size is None:
        lookup = checkpoint(lookup)
        size = estimate_size_bytes(lookup)
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), key, "left")
    return salted_lookup(rows, lookup, key)
