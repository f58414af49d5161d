"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py run DATA_DIR``.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes texts of
any length without truncation, and returns an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import cli
from holdfast.llm import jobs, mixing, secret_scan, simhash
from holdfast.llm.language import LanguageModel
from holdfast.llm.texts import configure_text_batches, word_count
from holdfast.operators.frames import ensure_min_partitions
from holdfast.sources.sinks import Output
from holdfast.sources.tables import Tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or a low probability for every corpus language.

    The model is trained on rows with a ``lang`` label and applied to all rows. Null and empty
    texts are dropped, and duplicate rows are kept or dropped together.
    """
    configure_text_batches(spark)
    docs = ensure_min_partitions(docs)
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates.

    Texts with no words form one cluster. Duplicate rows are reduced to one, and all rows with a
    null id are kept.
    """
    configure_text_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``, preserving all rows and null values."""
    configure_text_batches(spark)
    return secret_scan.mask_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids.

    A null source is treated as a separate source, null text counts as zero words, and duplicate
    rows get the same sampling decision.
    """
    configure_text_batches(spark)
    return mixing.resample_by_source(docs, word_count(), jobs.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every document copy a position in a training sequence.

    Null or empty text produces a single-token chunk, and duplicate rows are each packed.
    """
    configure_text_batches(spark)
    return jobs.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet table that the next one reads."""
    output = Output.of(spark, output_dir, "corpus_pipeline")
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(cli.main(modules=[sys.modules[__name__]]))
