"""Shared helpers for reading and processing document text."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdfast.operators.frames import ensure_min_partitions
from holdfast.sources.tables import Tables

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"


# Spark's default batch sizes suit small rows and use a lot of memory when rows are full documents.
TEXT_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
}
GATHERED_BYTES = 32 * 1024 * 1024


def configure_text_batches(spark: SparkSession) -> None:
    """Apply ``TEXT_BATCH_SETTINGS`` without overriding values already set on the session."""
    for name, value in TEXT_BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` with the text batch settings and enough partitions to use all cores."""
    configure_text_batches(spark)
    return ensure_min_partitions(Tables(spark, data_dir).read("documents"))


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.regexp_count(sanitised_text(), F.lit(WORD)).cast("long")


def each(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid copying the whole batch at once."""
    return (value.as_py() for value in values)


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``GATHERED_BYTES`` to amortise work over more texts."""
    buffer, size_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        size_bytes += batch.nbytes
        if size_bytes >= GATHERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, size_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def make_text_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *map(each, columns))), arrow_type)

    return F.arrow_udf(apply_to_batch, spark_type)
