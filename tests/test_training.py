"""Test training jobs. One run uses the default 100 trees; orchestration tests need only a few."""

import json
import time
from collections import Counter
from threading import Barrier, get_ident

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from holdfast.models import validation
from holdfast.models.classifiers import Boosting
from holdfast.models.inputs import LINEAR_FEATURES_COL, TREE_FEATURES_COL
from holdfast.models.validation import Training
from tests.comparing import to_sorted_rows

FAST_TRAINING = Training(Boosting(trees=4, max_depth=3, min_leaf_rows=2))


def make_synthetic_customers(num_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate customers who churn if they have an unresolved complaint or a basic card."""
    rng = np.random.default_rng(seed)
    customers = pd.DataFrame(
        {
            "customer_id": np.arange(num_rows),
            "unresolved_complaint_count": rng.poisson(0.2, num_rows),
            "card_tier": rng.choice(["basic", "gold", "plain", "silver"], num_rows),
            "app_rating_given": rng.choice([np.nan, 1.0, 5.0], num_rows),
            "credit_card_flag": 1,
        }
    )
    is_churner = (customers.unresolved_complaint_count > 0) | (
        customers.card_tier == "basic"
    )
    return customers.assign(churn=is_churner.astype(int))


def test_duplicate_rows_do_not_skew_training_partitions(spark):
    input_df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id) AS x")
    training_df = validation.build_training_table(input_df, 90_000)
    sizes = [
        row["count"]
        for row in training_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) > 2 and max(sizes) < 1.05 * 90_000 / len(sizes)
    assert training_df.exceptAll(input_df).isEmpty() and sum(sizes) == 90_000


def test_repartitioning_is_balanced_and_independent_of_input_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(validation, "ROWS_PER_SQUARED_TASK", 100)
    input_df = spark.range(900).selectExpr("IF(id % 3 = 0, -1, id) AS x")
    assignments = []
    for num_partitions in (1, 7):
        training_df = validation.build_training_table(
            input_df.repartition(num_partitions), 900
        )
        result_df = validation.repartition_training_table(training_df, 2)
        assignments.append(result_df.select("x", F.spark_partition_id()).collect())
    assert assignments[0] == assignments[1] and to_sorted_rows(
        result_df
    ) == to_sorted_rows(input_df)
    assert Counter(partition_id for _, partition_id in assignments[0]) == pytest.approx(
        {0: 450, 1: 450}, abs=2
    )


@pytest.mark.parametrize(("memory", "fits"), [(10**9, 8), (700_000, 3), (1, 1)])
def test_fit_parallelism_is_limited_by_executor_storage_memory(
    spark, monkeypatch, memory, fits
):
    assert validation.storage_bytes(spark) > 10**8
    monkeypatch.setattr(validation, "storage_bytes", lambda _: memory)
    training_df = spark.range(1_000).select("id", array_to_vector(F.array("id", "id")))
    assert Training().fits_at_once(training_df) == fits


@pytest.mark.parametrize(
    ("column", "fits"), [(TREE_FEATURES_COL, 4), (LINEAR_FEATURES_COL, 2)]
)
def test_binned_features_allow_more_parallel_fits(spark, monkeypatch, column, fits):
    monkeypatch.setattr(validation, "storage_bytes", lambda _: 3_000_000)
    training_df = spark.range(1_000).select(
        array_to_vector(F.array_repeat("id", 100)).alias(column)
    )
    assert Training().fits_at_once(training_df) == fits


def test_fits_exceeding_parallelism_limit_are_balanced_across_threads(spark):
    barrier = Barrier(3, timeout=60)

    def fit() -> int:
        barrier.wait()
        time.sleep(0.5)
        return get_ident()

    assert list(
        Counter(validation.run_parallel_fits(spark, [fit] * 6, 5)).values()
    ) == [2, 2, 2]
