"""A Parquet table with one row per key and upsert support."""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import InputError
from holdfast.session import get_shuffle_partitions
from holdfast.sources.storage import Storage
from holdfast.workspace import checkpoint

MergeFunction = Callable[[DataFrame], DataFrame]
# Maps the table's bucket count to a partition expression, which must depend only on the key.
Partitioner = Callable[[int], Column]

_VERSIONS_PER_FOLDER = 1_000


def partition_by_hash(key_col: str) -> Partitioner:
    return lambda buckets: F.pmod(F.xxhash64(key_col), F.lit(buckets))


def partition_by_day(date_col: str) -> Partitioner:
    return lambda buckets: F.unix_date(date_col)


def unsplit(buckets: int) -> Column:
    return F.lit(0)


@dataclass(frozen=True)
class _VersionManifest:
    """Each partition's segments as (directory, row count upper bound) pairs, oldest first."""

    no: int
    buckets: int
    pieces: dict[str, list[tuple[str, int]]]


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which each upsert writes new files for the affected partitions.

    ``merge`` reduces rows to one per key and must be associative. An upsert compacts a partition's
    older segments only while they are at most twice the size of the new segment. Write cost
    therefore scales with the batch size, and a partition never has more than a few dozen segments
    to merge on read. A version is committed once its manifest is written, and files are immutable,
    so an interrupted upsert leaves the previous version readable. A new table's bucket count is
    the session's number of shuffle partitions.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: MergeFunction
    split: Partitioner = unsplit

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` as ``version``, which defaults to the next version.

        Replaying the latest version or version 0 (the initial load) is a no-op.
        """
        latest = self._version()
        if version is None:
            version = latest.no + 1
        if 0 < version < latest.no:
            raise InputError(
                f"{self.folder} is past version {version}; its stream has lost track."
            )
        if version <= latest.no:
            return

        updates = checkpoint(self.merge(df))
        partition_expr = self.split(latest.buckets)
        version_dir = f"data/{version}-{uuid.uuid4().hex}"
        segments_by_partition = latest.pieces
        to_compact = []
        for partition, row_count in _count_rows_by_partition(
            updates, partition_expr
        ).items():
            segments = segments_by_partition.setdefault(partition, [])
            while segments and segments[-1][1] <= 2 * row_count:
                to_compact.append(segments.pop())
                row_count += to_compact[-1][1]
            segments.append((f"{version_dir}/part={partition}", row_count))
        if to_compact:
            updates = self.merge(self._scan(to_compact).unionByName(updates))
        rebalanced_df = updates.withColumn("part", partition_expr).hint(
            "rebalance", "part"
        )
        rebalanced_df.write.parquet(f"{self.folder}/{version_dir}", partitionBy="part")
        manifest_path = f"{self.folder}/versions/{version // _VERSIONS_PER_FOLDER:09}/{version:012}.json"
        manifest = _VersionManifest(version, latest.buckets, segments_by_partition)
        Storage(self.spark).write_text(manifest_path, json.dumps(asdict(manifest)))

    def exists(self) -> bool:
        return self._version().no >= 0

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``.

        If ``keys`` is given, return only matching rows and scan only their partitions.
        """
        manifest = self._version(version)
        partition_expr = self.split(manifest.buckets)
        partitions = (
            manifest.pieces
            if keys is None
            else _count_rows_by_partition(keys, partition_expr)
        )
        segment_lists = [manifest.pieces.get(partition, []) for partition in partitions]
        df = self._scan(segment for segments in segment_lists for segment in segments)
        columns = df.columns
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        is_compacted = segment_lists and all(
            len(segments) == 1 for segments in segment_lists
        )
        return (df if is_compacted else self.merge(df)).select(columns)

    def _version(self, max_version: int | None = None) -> _VersionManifest:
        """Load the latest manifest up to ``max_version``, listing directories lazily, newest first."""
        storage = Storage(self.spark)
        for manifest_dir in storage.matching(f"{self.folder}/versions/*"):
            for manifest_path in storage.matching(f"{manifest_dir}/*.json"):
                manifest = _VersionManifest(
                    **json.loads(storage.read_text(manifest_path))
                )
                if max_version is None or manifest.no <= max_version:
                    return manifest
        return _VersionManifest(-1, get_shuffle_partitions(self.spark), {})

    def _scan(self, segments: Iterable[tuple[str, int]]) -> DataFrame:
        paths = [f"{self.folder}/{segment_dir}" for segment_dir, _ in segments]
        return self.spark.read.schema(self.schema).parquet(*paths)


def make_sum_merge(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return merge


def _count_rows_by_partition(df: DataFrame, partition_expr: Column) -> dict[str, int]:
    return dict(df.groupBy(partition_expr.cast("string")).count().collect())
