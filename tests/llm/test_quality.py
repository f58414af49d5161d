import zlib

import numpy as np
import pandas as pd
import pytest

from holdfast.llm import jobs, quality
from holdfast.llm.additive_model import AdditiveModel, CyclicBoosting
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_pairwise_terms_capture_interactions_that_main_effects_miss():
    features = np.random.default_rng(0).uniform(-1, 1, size=(6_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def held_out_accuracy(boosting):
        model = AdditiveModel.fit(features[:4_000], labels[:4_000], boosting)
        return ((model.probability(features[4_000:]) >= 0.5) == labels[4_000:]).mean()

    assert held_out_accuracy(CyclicBoosting(pairs=1)) > 0.95
    assert held_out_accuracy(CyclicBoosting(pairs=0)) < 0.6


def test_model_fits_nonlinear_effect():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, size=(20_000, 3))
    true_probability = 1 / (1 + np.exp(-2 * np.sin(2 * features[:, 0])))
    model = AdditiveModel.fit(
        features, (rng.random(20_000) < true_probability).astype(float)
    )
    assert np.abs(model.probability(features) - true_probability).mean() < 0.04


def test_computes_quality_signals_for_short_text():
    values = quality.measure(b"Go go go.\nGo go go.\n\n$$ $$")
    signals = dict(zip(quality.SIGNALS, values, strict=True))
    assert signals["symbol_share"] == 4 / 26
    assert signals["distinct_word_share"] == 4 / 8
    assert signals["stutter_share"] == 1 / 8
    assert signals["repeated_line_share"] == pytest.approx(1 / 3)
    assert signals["finished_line_share"] == 2 / 3


def test_scoring_handles_edge_case_texts_and_labels(spark):
    texts = [
        generate_text(i, 40).replace(" ", " " if i % 2 else "### ") for i in range(80)
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts + EDGE_CASE_TEXTS), "signals", "score", "quality"
    )
    signals_df = quality.with_quality_signals(docs_df.union(docs_df))
    labels = [(i, i % 2) for i in range(60)] + [
        (0, 1),
        (61, None),
        (62, 7),
        (None, 1),
        (999, 0),
    ]
    model = quality.fit(
        signals_df, make_df(spark, labels, LABELS_SCHEMA), max_training_rows=100
    )
    scored = (
        quality.with_quality_score(signals_df, model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scored) == 2 * len(set(scored)) == 2 * docs_df.count()
    assert all(0 <= score <= 1 for _, score in scored)
    assert all((score >= 0.5) == doc_id % 2 for doc_id, score in scored if doc_id < 80)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    signals_df = quality.with_quality_signals(make_documents(spark, ["a", None]))
    model = quality.fit(signals_df, make_df(spark, labels, LABELS_SCHEMA))
    scores = [
        row.score for row in quality.with_quality_score(signals_df, model).collect()
    ]
    assert scores == pytest.approx([score, score])


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = pd.read_parquet(sample_dir / "labels.parquet")
    scores = jobs.quality_scores(spark, str(sample_dir)).orderBy("doc_id").toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scores.doc_id
    ]
    labelled = scores.merge(labels)
    assert (labelled.predicted == labelled.quality)[labelled.held_out].mean() > 0.93

    flipped = labelled.assign(quality=labelled.quality ^ labelled.held_out)
    flipped[["doc_id", "quality"]].astype(int).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    assert (
        jobs.quality_scores(spark, str(tmp_path))
        .orderBy("doc_id")
        .toPandas()
        .equals(scores)
    )
