import math
import zlib
from collections import Counter

import pytest
import regex

from holdfast.errors import ModelFitError
from holdfast.llm import jobs, language, ngrams
from holdfast.llm.language import LanguageModel
from holdfast.llm.ngrams import HashedNgrams
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    add_conflicting_columns,
)

SYLLABLES = {"north": "sk ø rn ta", "south": "lla ó ci ta"}
TRAINING_LANGUAGES = 3 * ["north", "south", "north"]
TRAINING_ROWS = [
    (i, generate_text(i, 8, SYLLABLES[lang]), lang)
    for i, lang in enumerate(TRAINING_LANGUAGES)
]


def reference_ngram_counts(text: str) -> Counter:
    normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    )


@pytest.mark.parametrize("window", [1, 3, 7, 1_000])
def test_ngram_counts_are_independent_of_window_size(monkeypatch, window):
    monkeypatch.setattr(ngrams, "WINDOW", window)
    texts = ["Ab,      ab  ÀB", "", "x", "", "東京 é 12 banana bandana", "!!"]
    actual = [Counter() for _ in texts]
    for chunk in HashedNgrams(bits=30).sparse_counts(texts):
        for row, bucket, count in zip(*chunk):
            actual[row][bucket] += count
    assert [sorted(c.values()) for c in actual] == [
        sorted(reference_ngram_counts(t).values()) for t in texts
    ]


def test_scores_match_reference_naive_bayes(spark):
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in TRAINING_ROWS:
        counts[lang] += reference_ngram_counts(text)
    vocabulary = set().union(*counts.values())

    def log_joint(text, lang, prior):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        known_ngrams = (
            gram
            for gram in reference_ngram_counts(text).elements()
            if gram in vocabulary
        )
        return math.log(prior) + sum(
            math.log((counts[lang][gram] + 0.1) / total) for gram in known_ngrams
        )

    # The reference implementation does not hash, so scores only match without hash collisions.
    model = LanguageModel.fit(
        make_df(spark, TRAINING_ROWS, DOCUMENTS_SCHEMA), HashedNgrams(bits=22)
    )
    assert model.log_probabilities.any(axis=0).sum() == len(vocabulary)
    for row in model.with_language(
        make_documents(spark, ["ta", "tallata", "rn ci", "q"])
    ).collect():
        log_odds = log_joint(row.text, "north", 2 / 3) - log_joint(
            row.text, "south", 1 / 3
        )
        assert row.lang_pred == ("north" if log_odds > 0 else "south")
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-abs(log_odds) / 4)), abs=1e-5
        )


def test_handles_edge_cases_and_scores_long_texts_in_full(spark):
    edge_case_rows = [
        (None, None, "north"),
        (50, "", "south"),
        (51, "unlabelled", None),
        TRAINING_ROWS[0],
    ]
    model = LanguageModel.fit(
        make_df(spark, TRAINING_ROWS + edge_case_rows, DOCUMENTS_SCHEMA)
    )
    bilingual_text = f"{generate_text(0, 10_000, SYLLABLES['north'])} {generate_text(0, 40_000, SYLLABLES['south'])}"
    docs_df = add_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, bilingual_text]), "score", "lang_pred"
    )
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in model.with_language(docs_df).collect()
    }
    assert [i for i in sorted(predictions) if predictions[i] == ("und", 0.0)] == [
        0,
        1,
        2,
        5,
    ]
    assert predictions[len(EDGE_CASE_TEXTS)] == ("south", 1.0)

    identified_df = model.keep_identified(docs_df)
    assert (
        identified_df.columns == docs_df.columns
        and identified_df.count() == len(predictions) - 4
    )
    north_df = model.keep_identified(docs_df, 0, ["north"])
    assert len(EDGE_CASE_TEXTS) not in [row.doc_id for row in north_df.collect()]


def test_rejects_texts_in_unknown_languages(spark):
    rows = [
        (i, generate_text(i, 4_000, SYLLABLES[lang]), lang)
        for i, lang in enumerate(TRAINING_LANGUAGES)
    ]
    model = LanguageModel.fit(make_df(spark, rows, DOCUMENTS_SCHEMA))
    north_text = generate_text(20, 60, SYLLABLES["north"])
    unknown_text = generate_text(21, 60, "ка ро ми ну ле")
    texts = [
        north_text,
        "taskø",
        f"{north_text} {unknown_text[:40]}",
        unknown_text,
        generate_text(22, 60, "qx wz vj"),
    ]
    docs_df = make_documents(spark, texts)
    assert sorted(row.doc_id for row in model.keep_identified(docs_df).collect()) == [
        0,
        1,
        2,
    ]
    for row in model.with_language(docs_df).filter("doc_id > 2").collect():
        assert row.lang_pred in SYLLABLES and row.score == 0


def test_handles_ties_and_empty_training_data(spark):
    docs_df = make_df(spark, [(1, "same", "b"), (2, "same", "a")], DOCUMENTS_SCHEMA)
    assert LanguageModel.fit(docs_df).with_language(docs_df).first()[-2:] == ("a", 0.5)
    empty_model = LanguageModel.fit(docs_df.limit(0))
    assert empty_model.with_language(docs_df).first()[-2:] == ("und", 0.0)
    filtered_df = empty_model.keep_identified(make_documents(spark, ["é", "1", None]))
    assert [row.text for row in filtered_df.collect()] == ["é"]


def test_fit_raises_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 4 << 18)
    with pytest.raises(ModelFitError, match="fewer hash bits"):
        LanguageModel.fit(make_df(spark, TRAINING_ROWS, DOCUMENTS_SCHEMA))


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_documents):
    rows = jobs.languages(spark, str(sample_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        r.lang_pred == sample_documents[r.doc_id]["lang"] for r in rows if r.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
