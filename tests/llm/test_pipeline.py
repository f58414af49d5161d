import pytest

import corpus_pipeline
from holdfast.llm import jobs
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    add_conflicting_columns,
)

PER_DOCUMENT_JOBS = [
    jobs.languages,
    jobs.packed_pieces,
    jobs.quality_scores,
    jobs.secret_report,
    jobs.simhash_components,
    jobs.source_mix,
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (i, generate_text(i, 40 + i % 9), "xx", "bulk" if i < 80 else "rare")
        for i in range(100)
    ]
    long_text = generate_text(200, 3_000)
    # The password is a dummy test value.
    injected_texts = [
        rows[3][1],
        long_text,
        f"{long_text} more",
        "1 2 3",
        None,
        "my password=made-up-value here",
    ]
    rows += [(i, text, None, "rare") for i, text in enumerate(injected_texts, 100)] + [
        rows[90]
    ]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toPandas()
    identified, deduplicated, masked, mixed = (
        spark.read.parquet(str(tmp_path / "out" / name)).toPandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for stage in (identified, deduplicated, masked, mixed):
        assert list(stage.columns) == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(identified.doc_id) == sorted([*range(103), 90, 105])
    assert (
        sorted(deduplicated.doc_id) == sorted(masked.doc_id) == [*range(100), 101, 105]
    )
    assert set(masked.text) - set(deduplicated.text) == {"my [REDACTED] here"}
    assert (masked.n_chars == masked.text.str.len()).all()

    words_per_source = mixed.text.str.split().str.len().groupby(mixed.source).sum()
    total = masked.text.str.split().str.len().sum()
    assert words_per_source.tolist() == pytest.approx(
        [total / 3, 2 * total / 3], rel=0.06
    )
    assert sorted(packed.doc_id[packed.piece == 0]) == sorted(mixed.doc_id)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_tables(spark, tmp_path, texts):
    rows = [(i if i % 4 else None, text, "xx") for i, text in enumerate(texts)]
    docs_df = add_conflicting_columns(
        make_df(spark, 2 * rows, DOCUMENTS_SCHEMA), "score", "size", "count", "offset"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    ids_with_letters = {
        doc_id for doc_id, text, _ in rows if any(map(str.isalpha, text or ""))
    }
    assert {row.doc_id for row in packed_df.collect()} == ids_with_letters


def test_jobs_return_no_rows_for_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(str(sample_dir / table)).limit(0).write.parquet(
            str(tmp_path / table)
        )
    for job in PER_DOCUMENT_JOBS:
        assert job(spark, str(tmp_path)).collect() == []


def test_jobs_handle_invalid_utf8_and_all_null_columns(spark, tmp_path):
    # The invalid UTF-8 text is synthetic test data.
    invalid_text_expr = "IF(id = 0, string(X'61ff20c3'), NULL) AS text"
    null_exprs = [
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "int(NULL) AS quality",
    ]
    for table in ("documents.parquet", "labels.parquet"):
        df = spark.range(3).selectExpr("id AS doc_id", invalid_text_expr, *null_exprs)
        df.write.parquet(str(tmp_path / table))
    for job in PER_DOCUMENT_JOBS:
        assert len(job(spark, str(tmp_path)).collect()) == 3
    assert sorted(jobs.training_sequences(spark, str(tmp_path)).first().doc_ids) == [
        0,
        1,
        2,
    ]
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [0]
