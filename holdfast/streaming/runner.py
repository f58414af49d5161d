"""Helpers for reading tables as streams and running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from holdfast.sources.sinks import Output
from holdfast.sources.tables import Tables, load

# By default Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    By default the query processes all available files and stops. Set ``every`` to an interval,
    such as '1 minute', to keep polling for new files. ``files_per_batch`` limits the size of each
    micro-batch, not the total number of files.
    """

    files_per_batch: int = 1_000
    every: str | None = None


def read_stream(tables: Tables, name: str, schema: str, config: Pace) -> DataFrame:
    """Read a table as a Parquet file stream with the given schema."""
    load(tables.spark.read.format("parquet").schema(schema), tables.path(name))
    reader = tables.spark.readStream.options(
        maxFilesPerTrigger=config.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # File streams need a directory or a glob. This glob also matches a single-file table.
    return reader.schema(schema).parquet(tables.path(f"{{{name}}}"))


def run(writer: DataStreamWriter, output: Output, config: Pace) -> None:
    """Run a streaming query until it terminates, storing its checkpoint next to its outputs."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", output.path("progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Output,
    config: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch and its 1-based batch number.

    After a restart, the last batch may be replayed with the same rows and number.
    """
    run(
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, batch_id + 1)
        ),
        output,
        config,
    )
