"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import InputError
from holdfast.llm import (
    exact_search,
    learned_partitions,
    licenses,
    mixing,
    packing,
    quality,
    revisits,
    secret_scan,
    simhash,
    tokens,
    warc,
)
from holdfast.llm.language import LanguageModel
from holdfast.llm.sampling import held_out
from holdfast.llm.texts import read_documents, word_count
from holdfast.sources.tables import Tables, load
from holdfast.workspace import checkpoint

SOURCE_WEIGHTS = mixing.cycling_weights((1, 2, 3))

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th embedding."""
    embeddings_df = Tables(spark, data_dir).read("embeddings")
    return learned_partitions.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th embedding, quantized in steps of 1/256."""
    quantized_df = exact_search.quantize_embeddings(
        Tables(spark, data_dir).read("embeddings"), 256
    )
    return exact_search.top_k(quantized_df, quantized_df.filter("vec_id % 50 = 0"), k=5)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offsets and counts of secrets in each document, without exposing their values."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    pattern_matches = filter_by_kind(*secret_scan.PATTERN_KINDS)
    return secret_scan.with_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(k)).cast("long").alias(f"n_{k}")
            for k in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(pattern_matches)).cast("long").alias("n_confirmed"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    word_counts_df = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    mix_plan_df = mixing.with_copy_counts(
        checkpoint(word_counts_df), F.col("size"), SOURCE_WEIGHTS
    )
    return mix_plan_df.selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.size * mix.copies AS taken",
        "mix.copies",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    is_held_out = held_out(folds=3, fold=1)
    signals_df = quality.with_quality_signals(read_documents(spark, data_dir))
    features_df = checkpoint(signals_df.select("doc_id", "signals"))
    model = quality.fit(
        features_df, Tables(spark, data_dir).read("labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = quality.with_quality_score(features_df, model)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate cluster."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.find_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(folds=4, fold=2)
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).with_language(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(read_documents(spark, data_dir))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed training sequences with their token ids and document start offsets."""
    chunks_df = _tokenize_documents(read_documents(spark, data_dir), None)
    return packing.assemble_sequences(packing.pack(chunks_df, SEQUENCE_TOKENS))


def file_licenses(spark: SparkSession, files_path: str) -> DataFrame:
    """Detect each file's declared or inherited licence from a Parquet table (doc_id, path, text)."""
    return licenses.detect_licenses(load(spark.read.format("parquet"), files_path))


def archive_revisits(spark: SparkSession, archive_path: str) -> DataFrame:
    """Resolve each not-modified revisit record in a WARC directory to its page and headers."""
    return revisits.resolve_revisits(
        warc.parse_records(warc.read_records(spark, archive_path))
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each chunk a position in a sequence, replacing its token ids with their checksum."""
    chunks_df = _tokenize_documents(docs, tokenizer_dir)
    return packing.pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise InputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return tokens.tokenize_and_chunk(
        docs, f"{resolved_dir}/{TOKENIZER_FILE}", SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
