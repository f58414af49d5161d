from datetime import date

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import InputError
from holdfast.plans import preparation, profiling
from tests.comparing import to_sorted_rows
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_distinct_counts_are_within_tolerance_and_constant_flags_exact(
    spark, data_dir
):
    labelled = pd.read_parquet(f"{data_dir}/labelled_customers.parquet")
    profile = to_sorted_rows(profiling.approx_distinct_profile(spark, data_dir))
    assert sorted(row[0] for row in profile) == sorted(labelled.columns)
    for name, value_count, estimate, is_constant in profile:
        distinct_count = labelled[name].nunique()
        assert (value_count, is_constant) == (
            labelled[name].count(),
            distinct_count <= 1,
        )
        assert abs(estimate - distinct_count) <= max(1, 0.05 * distinct_count)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    labelled = pd.read_parquet(f"{data_dir}/labelled_customers.parquet")
    result = (
        profiling.approx_feature_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("pct")
    )
    assert len(result) == 82 * 2 * 7
    for (name, churn), quantiles in result.groupby(["feature_name", "churn"]):
        values = np.sort(labelled[name][labelled.churn == churn].dropna())
        assert set(quantiles.value_count) == {len(values)}
        if not len(values):
            assert quantiles.quantile_value.isna().all()
            continue
        assert quantiles.quantile_value.is_monotonic_increasing
        min_rank = np.searchsorted(values, quantiles.quantile_value, "left") + 1
        max_rank = np.searchsorted(values, quantiles.quantile_value, "right")
        target_rank = quantiles.pct * len(values) / 100
        assert (min_rank <= max_rank).all()
        assert (
            abs(np.clip(target_rank, min_rank, max_rank) - target_rank)
            <= 0.001 * len(values) + 1
        ).all()


def test_empty_extract_is_profiled_with_one_row_per_feature(spark, tmp_path):
    input_dir = write_tables(tmp_path, labelled_customers=[], scoring_customers=[])
    null_stats_df = profiling.null_profile(spark, input_dir).drop(
        "dataset", "feature_name"
    )
    assert to_sorted_rows(null_stats_df) == [(0, 0, None)] * 97 * 2
    numeric_stats_df = profiling.numeric_profile(spark, input_dir).drop(
        "dataset", "feature_name"
    )
    assert to_sorted_rows(numeric_stats_df) == [(0, None, None, None, None)] * 82 * 2
    assert to_sorted_rows(
        preparation.feature_roles(spark, input_dir).select("feature_role").distinct()
    ) == [("constant",)]


def test_constant_training_features_are_dropped_from_both_extracts(
    spark, odd_dir, tmp_path
):
    preparation.feature_roles(spark, odd_dir, str(tmp_path))
    constant_cols = {
        "home_town",
        "credit_card_flag",
        "card_tier",
        "credit_limit",
        "emi_amount",
    }
    for table in ("labelled_customers", "scoring_customers"):
        input_df = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        output_df = spark.read.parquet(f"{tmp_path}/{table}")
        assert set(input_df.columns) - set(output_df.columns) == constant_cols | {
            "consent_flag"
        }
        assert output_df.count() == input_df.count()


def test_matrix_is_partitioned_by_dataset_and_written_with_feature_names(
    spark, odd_dir, tmp_path
):
    matrix_df = preparation.encoded_feature_matrix(spark, odd_dir, str(tmp_path))
    names = (
        pd.read_parquet(tmp_path / "feature_names")
        .sort_values("place")
        .feature_name.tolist()
    )
    assert names[:3] == ["age", "gender", "marital_status"]
    assert len(names) == len(matrix_df.first().features)
    partitions = sorted(path.name for path in (tmp_path / "matrix").glob("dataset=*"))
    assert partitions == ["dataset=labelled", "dataset=scoring"]


def test_dual_columns_are_empty_when_no_feature_is_partially_missing(spark, tmp_path):
    rows = [{"customer_id": n, "age": n, "churn": 0} for n in range(2)]
    input_dir = write_tables(
        tmp_path, labelled_customers=rows, scoring_customers=rows[:1]
    )
    duals_df = preparation.missing_dual_columns(spark, input_dir)
    assert (
        to_sorted_rows(duals_df.select("low_values", "high_values")) == [((), ())] * 3
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.feature_roles,
        preparation.encoded_feature_matrix,
        profiling.feature_drift,
    ],
)
def test_rejects_scoring_extract_with_missing_feature_column(spark, tmp_path, job):
    input_dir = write_tables(
        tmp_path, labelled_customers=EdgeCaseTableGenerator().labelled(5)
    )
    labelled = pd.read_parquet(tmp_path / "labelled_customers.parquet")
    labelled.drop(columns=["age", "churn"]).to_parquet(
        tmp_path / "scoring_customers.parquet"
    )
    with pytest.raises(InputError, match="lacks the columns age"):
        job(spark, input_dir)
