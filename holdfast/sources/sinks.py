"""Writers that save each job output to its own subdirectory."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import InputError
from holdfast.sources.storage import Storage
from holdfast.workspace import resolve_output_dir

_METADATA_DIR = "_holdfast"
_KEEP_NULL_FIELDS_OPTIONS = {"ignoreNullFields": "false"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Output:
    """A job's output directory.

    Each output is written to a staging path and committed only when complete, so a failed write
    leaves the previous output intact. Output from a previous run is backed up in
    ``_holdfast/_replaced``. Subdirectories created by other tools are never modified. Writers
    return the data read back from storage, so downstream steps do not recompute it.

    If a run crashes while swapping outputs, the next writer completes the swap.
    """

    folder: str
    _written: set[str] = field(default_factory=set, compare=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str | None, job_name: str) -> "Output":
        return cls(resolve_output_dir(spark, output_dir, job_name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @contextmanager
    def replacing(self, spark: SparkSession, name: str) -> Iterator[str]:
        """Yield a staging path and commit it as output ``name`` if the block succeeds."""
        storage = Storage(spark)
        marker_path = self.path(f"{_METADATA_DIR}/{name}")
        if storage.exists(self.path(name)) and not storage.exists(marker_path):
            raise InputError(
                f"{self.path(name)} is in the way; choose another output folder."
            )
        if storage.exists(marker_path) and not storage.exists(self.path(name)):
            self._finish_swap(storage, name)
        attempt_id = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging_path = self.path(f"{_METADATA_DIR}/_staged/{attempt_id}")
        try:
            yield staging_path
        except Exception:
            storage.discard(staging_path)
            raise
        storage.make_folder(marker_path)
        self._swap(
            storage,
            name,
            staging_path,
            self.path(f"{_METADATA_DIR}/_replaced/{attempt_id}"),
        )
        spark.catalog.refreshByPath(self.path(name))

    def table(
        self, name: str, rows: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet files partitioned by ``partition_cols``."""
        return self._write(name, rows, "parquet", partition_cols)

    def csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write CSV files, each with a header row."""
        return self._write(
            name, rows, "csv", header="true", escape='"', **_KEEP_WHITESPACE_OPTIONS
        )

    def json(self, name: str, rows: DataFrame) -> DataFrame:
        """Write JSON Lines files with one object per row."""
        return self._write(name, rows, "json", **_KEEP_NULL_FIELDS_OPTIONS)

    def lines(self, name: str, rows: DataFrame) -> None:
        """Write the single string column of ``rows`` as text files."""
        with self.replacing(rows.sparkSession, name) as staging_path:
            rows.write.text(staging_path)

    def json_array(self, name: str, df: DataFrame) -> DataFrame:
        """Write one JSON array sorted by the leading columns. Use only for bounded-size results."""
        records = F.sort_array(F.collect_list(F.struct("*")))
        self.lines(name, df.agg(F.to_json(records, _KEEP_NULL_FIELDS_OPTIONS)))
        return df.sparkSession.read.json(self.path(name), df.schema)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        partition_cols: Sequence[str] = (),
        **options,
    ) -> DataFrame:
        with self.replacing(rows.sparkSession, name) as staging_path:
            rows.write.save(
                staging_path, file_format, partitionBy=list(partition_cols), **options
            )
        saved_df = rows.sparkSession.read.load(
            self.path(name), file_format, rows.schema, **options
        )
        return saved_df.select(rows.columns) if partition_cols else saved_df

    def _finish_swap(self, storage: Storage, name: str) -> None:
        """Recover an interrupted swap. A staged output with a matching backup is fully written."""
        staging_glob = self.path(f"{_METADATA_DIR}/_staged/{name}-????????T??????-*")
        for staging_path in storage.matching(staging_glob):
            if storage.exists(
                self.path(
                    f"{_METADATA_DIR}/_replaced/{staging_path.rpartition('/')[2]}"
                )
            ):
                storage.move(staging_path, self.path(name))
                return

    def _swap(
        self, storage: Storage, name: str, staging_path: str, backup_path: str
    ) -> None:
        has_previous_output = storage.exists(self.path(name))
        if has_previous_output:
            storage.move(self.path(name), backup_path)
        try:
            storage.move(staging_path, self.path(name))
        except Exception:
            if has_previous_output:
                storage.move(backup_path, self.path(name))
            raise
        # A stream publishes after every micro-batch and needs no backups of its own output.
        if name in self._written:
            storage.discard(backup_path)
        self._written.add(name)
