import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import jobs, knapsack, mixing
from holdfast.llm.texts import word_count
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    add_conflicting_columns,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
SIZE_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4
)


def collect_source_totals(plan_df) -> dict:
    totals_df = plan_df.groupBy("source", "mix.target").agg(
        F.expr("sum(mix.size * mix.copies)")
    )
    return {
        source: (target, sampled_size)
        for source, target, sampled_size in totals_df.collect()
    }


@settings(deadline=None)
@given(SIZE_COUNTS_STRATEGY, st.integers(0, 150))
def test_closest_subset_sum_matches_brute_force(size_counts, target):
    lengths = np.array(list(size_counts))
    counts = np.array(list(size_counts.values()))
    sums = {
        lengths @ choice
        for choice in itertools.product(*(range(n + 1) for n in counts))
    }
    selected = knapsack.closest_subset_sum(lengths, counts, target, seed=3)
    assert (0 <= selected).all() and (selected <= counts).all()
    assert selected @ lengths == min(
        sums, key=lambda total: (abs(total - target), total)
    )


def test_meets_large_budget_exactly_without_length_bias():
    lengths = np.arange(3, 20_000, 7)
    counts = np.random.default_rng(0).integers(10**5, 10**6, len(lengths))
    selected = knapsack.select_counts_for_budget(
        lengths, counts, budget := int(lengths @ counts) // 3, seed=0
    )
    assert selected @ lengths == budget
    assert np.quantile(np.abs(selected / counts - 1 / 3), 0.99) < 0.001


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_df(
        spark, [(i, "ab"[i % 2], 5 + i % 3) for i in range(120)], DOC_SIZES_SCHEMA
    )

    def collect_sample(df, seed):
        weights = mixing.named_weights({"a": 1})
        sampled_df = mixing.resample_by_source(
            df, F.col("size"), weights, budget_share=0.25, seed=seed
        )
        return sorted(sampled_df.collect())

    baseline = collect_sample(docs_df, 0)
    assert {row.source for row in baseline} == {"a"} and sum(
        row.size for row in baseline
    ) == 180
    assert (
        baseline
        == collect_sample(docs_df.repartition(7), 0)
        != collect_sample(docs_df, 1)
    )


def test_upsampling_edge_cases_preserves_columns_and_repeats_whole_rows(spark):
    rows = [(i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None, "odd"), rows[3], (99, "", None, "wordless")]
    docs_df = add_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA),
        "size",
        "mix",
        "_mix",
        "_stratum",
        "_rule",
    )
    sampled_df = mixing.resample_by_source(
        docs_df, word_count(), mixing.cycling_weights([1]), budget_share=2
    )
    assert sampled_df.columns == docs_df.columns
    assert Counter(row[:2] for row in sampled_df.collect()) == Counter(
        row[:2] for row in 2 * rows[:-1]
    )
    assert (
        mixing.resample_by_source(
            docs_df.limit(0), word_count(), jobs.SOURCE_WEIGHTS
        ).collect()
        == []
    )


def test_source_mix_meets_word_count_targets(spark, sample_dir, sample_documents):
    plan = jobs.source_mix(spark, str(sample_dir)).toPandas()
    sizes = {
        i: len(doc["text"].encode().split()) for i, doc in sample_documents.items()
    }
    assert dict(zip(plan.doc_id, plan["size"])) == sizes
    sources = plan.groupby("source").agg({"target": "max", "taken": "sum"})
    weights = np.resize([1, 2, 3], len(sources))
    assert sources.target.tolist() == pytest.approx(
        sum(sizes.values()) * weights / weights.sum()
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert (plan.taken <= 3 * plan["size"]).all()
