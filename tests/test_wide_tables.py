"""Test that wide-table preprocessing generates JIT-compilable code without changing results."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from holdfast.features import infer_features
from holdfast.models.inputs import Vectorizer, assemble_feature_vector
from holdfast.operators import encoding, profiling
from holdfast.operators.folds import with_folds
from holdfast.operators.profiling import FeatureStats

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8_000


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory) -> DataFrame:
    """Build a table of 90 numeric features with nulls and NaNs, plus a string column mid-schema."""
    missing_cases = "WHEN 0 THEN NULL WHEN 1 THEN double('NaN')"
    numeric_exprs = [
        f"CASE (id + {n}) % 9 {missing_cases} ELSE hash(id, {n}) END AS x{n}"
        for n in range(90)
    ]
    tier_expr = "array('gold', NULL, 'basic')[int(id % 3)] AS tier"
    columns = [
        "id AS customer_id",
        *numeric_exprs[:40],
        tier_expr,
        *numeric_exprs[40:],
        "int(id % 2) AS churn",
    ]
    path = str(tmp_path_factory.mktemp("wide") / "customers")
    spark.range(600).selectExpr(*columns).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def vectorizer(wide) -> Vectorizer:
    return Vectorizer.fit(wide)


@pytest.fixture(autouse=True)
def joined_categories(monkeypatch):
    monkeypatch.setattr(encoding, "SHORT_LIST_BYTES", 0)


def count_interpreted_stages(df: DataFrame) -> int:
    """Count the whole-stage codegen stages with a method that exceeds the JIT size limit."""
    conf = df.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    original_aqe = conf.get(aqe_key)
    conf.set(aqe_key, False)
    try:
        stages = df.select("*")._jdf.queryExecution().debug().codegenToSeq()
    finally:
        conf.set(aqe_key, original_aqe)
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert min(method_sizes) > 0
    return sum(size > JIT_METHOD_LIMIT_BYTES for size in method_sizes)


def get_join_column_counts(plan) -> list[int]:
    """Return the number of output columns for each join in a logical plan."""
    root_counts = [plan.output().size()] if plan.nodeName() == "Join" else []
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return root_counts + [
        count for child in children for count in get_join_column_counts(child)
    ]


def test_feature_vectors_include_all_slots_and_codegen_stays_within_jit_limit(
    wide, vectorizer
):
    vectors_df = vectorizer.transform(wide, "customer_id", "tier")
    encoded_df = vectorizer.encode(wide)
    expected_df = encoded_df.select(
        "customer_id", "tier", assemble_feature_vector(encoded_df, vectorizer.slots)
    )
    assert sorted(vectors_df.collect()) == sorted(expected_df.collect())
    assert count_interpreted_stages(vectors_df) == 0


def test_fold_vectorization_codegen_stays_within_jit_limit(wide, vectorizer):
    vectors_df = vectorizer.transform(with_folds(wide), "customer_id", "churn", "fold")
    assert dict(vectors_df.groupBy("fold").count().collect()) == dict.fromkeys(
        range(1, 6), 120
    )
    # The scan for fold-boundary rows exceeds the limit, but only reads other rows' ID and label.
    assert count_interpreted_stages(vectors_df) <= 1


def test_feature_stats_are_computed_without_exploding_rows(spark, monkeypatch):
    rows = [
        (2.0, 7, None, "a", "a"),
        (float("nan"), 7, None, "b", None),
        (-1.0, *[None] * 3, "a"),
    ]
    customers_df = spark.createDataFrame(
        rows, "x double, `o ne` int, none int, t string, u string"
    )
    original_collect = type(customers_df).collect
    plans = []

    def collect_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(customers_df), "collect", collect_spy)
    features = infer_features(customers_df)
    assert list(profiling.extents(customers_df, features).values()) == [
        FeatureStats(1, True, -1.0, 2.0),
        FeatureStats(1, False, 7.0, 7.0),
        FeatureStats(3, False),
        FeatureStats(1, True),
        FeatureStats(1, False),
    ]
    assert set(profiling.extents(customers_df.limit(0), features).values()) == {
        FeatureStats()
    }
    assert profiling.extents(customers_df, []) == {}
    assert plans and not any("Generate" in plan for plan in plans)
