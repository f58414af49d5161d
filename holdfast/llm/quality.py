"""A document quality classifier: an additive model over features of the full text.

Features are extracted once, in the task that reads the text. Only the features are joined to the
labels, so text is never shuffled. Null text is treated as empty; empty text has all-zero features
and is scored normally. Text is never truncated, and identical texts get identical scores.
Duplicate rows are each scored, other columns are passed through unchanged, and empty input
produces empty output.
"""

import math
import operator
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.additive_model import AdditiveModel, CyclicBoosting
from holdfast.llm.sampling import bounded_sample
from holdfast.llm.texts import make_text_udf, sanitised_text
from holdfast.llm.vectors import matrix

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "prose_mark_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.bincount(list(codes), minlength=256) for codes in _BYTE_CLASSES.values()]
)

# Model feature names, in the order returned by ``measure``.
SIGNALS = (
    *_BYTE_CLASSES,
    "compressed_share",
    "log_words",
    "mean_word_bytes",
    "word_bytes_spread",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def measure(text: bytes) -> list[float]:
    """Compute the ``SIGNALS`` feature values for UTF-8 encoded text."""
    words = text.split()
    if not words:
        return [0.0] * len(SIGNALS)
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(_BYTE_CLASS_MASKS @ byte_counts / len(text)).tolist(),
        len(zlib.compress(text, 1)) / len(text),
        math.log(len(words)),
        lengths.mean(),
        lengths.std(),
        np.count_nonzero(lengths <= 3) / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(words) / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
    ]


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add or replace ``signals``, the feature vector computed from ``text``."""
    signals_udf = make_text_udf(measure, "array<double>")
    return docs.withColumn("signals", signals_udf(sanitised_text().cast("binary")))


def fit(
    features: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: CyclicBoosting = CyclicBoosting(),
    seed: int = 0,
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from ``features.signals``, joined on ``doc_id``.

    The model is fitted to a seeded sample of at most ``max_training_rows`` labelled rows. Labels
    other than 0 and 1 are ignored, and conflicting labels for a document resolve to 0.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("quality"))
    )
    examples = features.select("doc_id", "signals").join(doc_labels, "doc_id")
    sample = bounded_sample(examples, max_training_rows, seed).toArrow()
    feature_matrix = matrix(sample["signals"], len(SIGNALS))
    return AdditiveModel.fit(feature_matrix, np.asarray(sample["quality"]), boosting)


def with_quality_score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score``: the probability that quality is 1, based only on ``signals``."""

    @F.arrow_udf("double")
    def score(signals: pa.Array) -> pa.Array:
        return pa.array(model.probability(matrix(signals, len(SIGNALS))))

    return features.withColumn("score", score("signals"))
