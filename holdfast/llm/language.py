"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Only totals per language and hash bucket are
shuffled, so model size is independent of corpus size. Scoring needs no shuffle.

Texts of any length are processed in full, one window at a time. Rows are not deduplicated. Ties
between languages go to the first in code point order. Other columns pass through unchanged, and
empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import ModelFitError
from holdfast.llm.ngrams import HashedNgrams
from holdfast.llm.texts import each, coalesce_batches, sanitised_text

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 1024 * 1024
# Names and headings may contain only rare letters, so noise detection needs about a sentence.
NOISE_CHARACTERS = 50

# Sentinel bucket that holds each language's document count during training.
_DOCUMENTS = -1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log probabilities for each language.

    Buckets not seen in any language are stored as 0 in ``log_probabilities``. ``log_unseen`` holds
    their smoothed log probability for each language.
    """

    ngrams: HashedNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_unseen: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ngrams: HashedNgrams = HashedNgrams(),
        smoothing: float = 0.1,
    ) -> "LanguageModel":
        """Fit the model on ``text`` and ``lang``, ignoring rows where ``lang`` is null.

        The model size is checked against ``MAX_MODEL_BYTES`` before counting n-grams. With the
        default number of buckets, the limit allows 256 languages.
        """
        labelled_df = docs.select(
            F.col("lang").cast("string"), sanitised_text().alias("text")
        ).dropna()
        max_languages = MAX_MODEL_BYTES // (4 * ngrams.buckets)
        languages_df = labelled_df.select("lang").distinct().orderBy("lang")
        languages = [row.lang for row in languages_df.take(max_languages + 1)]
        if len(languages) > max_languages:
            raise ModelFitError(
                f"More than {max_languages} languages need n-grams with fewer hash bits."
            )

        ngram_counts = _count_ngrams(labelled_df, languages, ngrams)
        counts = np.zeros((len(languages), ngrams.buckets + 1), np.float32)
        counts[ngram_counts["language"], ngram_counts["bucket"]] = ngram_counts["count"]
        doc_counts = counts[:, _DOCUMENTS]
        counts = counts[:, :_DOCUMENTS]
        # Mask n-grams not seen in training, since they are not evidence for any language.
        is_seen = counts.any(axis=0)
        totals = counts.sum(axis=1, keepdims=True) + smoothing * max(
            1, int(is_seen.sum())
        )
        log_probabilities = np.log((counts + smoothing) / totals) * is_seen
        log_priors = np.log(doc_counts / doc_counts.sum())
        log_unseen = np.log(smoothing / totals)
        return cls(ngrams, languages, log_priors, log_probabilities, log_unseen.ravel())

    def with_language(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its probability ``score``, using only ``text``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        training set was empty. A text of at least ``NOISE_CHARACTERS`` is treated as noise if it is
        more likely under a uniform n-gram distribution than under its predicted language (e.g. text
        in an unseen script). It keeps the predicted language but scores 0.
        """
        prediction = self._guess(docs)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        allowed_languages: Iterable[str] | None = None,
    ) -> DataFrame:
        """Keep rows scoring at least ``min_score`` in one of ``allowed_languages`` (default: all).

        A model with no languages can only filter out texts that contain no letters.
        """
        if not self.languages and allowed_languages is None:
            return docs.filter(sanitised_text().rlike(r"\p{L}"))
        prediction = self._guess(docs)
        allowlist = sorted(
            set(self.languages if allowed_languages is None else allowed_languages)
            - {UNDETERMINED}
        )
        return docs.filter(
            prediction.lang_pred.isin(allowlist) & (prediction.score >= min_score)
        )

    def _guess(self, docs: DataFrame) -> Column:
        ngrams = self.ngrams
        log_priors = self.log_priors
        log_unseen = self.log_unseen
        labels = np.array([*self.languages, UNDETERMINED], object)
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            log_likelihoods, num_seen, num_unseen = _log_likelihoods(
                texts, ngrams, broadcast_log_probs.value
            )
            log_joint = log_likelihoods + log_priors[:, None]
            best_idx = log_joint.argmax(axis=0)
            # Rescale, as counting each character once per n-gram length overstates the odds.
            odds = np.exp((log_joint - log_joint.max(axis=0)) / ngrams.longest)
            lang_log_likelihood = (
                log_likelihoods[best_idx, np.arange(len(texts))]
                + num_unseen * log_unseen[best_idx]
            )
            noise_log_likelihood = -(num_seen + num_unseen) * np.log(ngrams.buckets)
            is_long_enough = num_seen + num_unseen >= NOISE_CHARACTERS * ngrams.longest
            is_noise = is_long_enough & (noise_log_likelihood > lang_log_likelihood)
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in each(texts)], bool
            )
            lang_pred = pa.array(
                labels[np.where(has_letter, best_idx, -1)], pa.string()
            )
            score = pa.array((has_letter & ~is_noise) / odds.sum(axis=0))
            return pa.StructArray.from_arrays(
                [lang_pred, score], ["lang_pred", "score"]
            )

        return predict_language(sanitised_text())


def _log_likelihoods(
    texts: pa.Array, ngrams: HashedNgrams, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log likelihoods by language and text, and seen and unseen n-gram counts per text."""
    sums = np.zeros((len(log_probabilities), len(texts)))
    num_ngrams, num_unseen = np.zeros((2, len(texts)))
    for rows, buckets, counts in ngrams.sparse_counts(each(texts)):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        text_idx = rows[starts]
        for language_sums, weights in zip(sums, log_probabilities):
            language_sums[text_idx] += np.add.reduceat(
                weights[buckets] * counts, starts
            )
        num_ngrams[text_idx] += np.add.reduceat(counts, starts)
        num_unseen[text_idx] += np.add.reduceat(
            counts * (log_probabilities[0][buckets] == 0), starts
        )
    return sums, num_ngrams - num_unseen, num_unseen


def _count_ngrams(
    labelled_df: DataFrame, languages: list[str], ngrams: HashedNgrams
) -> pa.Table:
    """Return n-gram ``count`` by ``bucket`` and ``language`` (an index into ``languages``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                totals = np.zeros(ngrams.buckets, np.int64)
                for _, buckets, counts in ngrams.sparse_counts(each(texts)):
                    np.add.at(totals, buckets, counts)
                nonzero_buckets = np.flatnonzero(totals)
                yield pa.record_batch(
                    {
                        "language": np.full(
                            len(nonzero_buckets) + 1, languages.index(lang.as_py())
                        ),
                        "bucket": np.append(nonzero_buckets, _DOCUMENTS),
                        "count": np.append(totals[nonzero_buckets], len(texts)),
                    }
                )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "language long, bucket long, count long"
    )
    return (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
