from collections import Counter

import numpy as np
import pytest

from holdfast.errors import InputError
from holdfast.operators.folds import with_folds
from holdfast.plans.preparation import stratified_folds
from holdfast.sources.tables import Tables
from tests.comparing import to_sorted_rows


def round_robin_fold_sizes(labels, num_folds=5):
    """Count rows per (label, fold) when sorted labels are assigned to folds round-robin."""
    return Counter((label, i % num_folds + 1) for i, label in enumerate(sorted(labels)))


def test_folds_are_shuffled_and_grouped_by_customer(spark, data_root):
    folds_pdf = stratified_folds(spark, str(data_root / "sf0.01")).toPandas()
    assert Counter(zip(folds_pdf.churn, folds_pdf.fold)) == round_robin_fold_sizes(
        folds_pdf.churn
    )
    ordered_folds = folds_pdf.sort_values("customer_id").fold.to_numpy()
    assert abs(np.corrcoef(ordered_folds, np.arange(len(ordered_folds)))[0, 1]) < 0.05
    assert max(Counter(np.diff(ordered_folds) % 5).values()) < 0.25 * len(ordered_folds)
    folds_by_customer = folds_pdf.groupby(["customer_id", "churn"]).fold
    assert (
        (folds_by_customer.size() > 1).sum()
        > 8
        >= (folds_by_customer.nunique() > 1).sum()
    )


def test_fold_assignment_does_not_depend_on_rows_per_task(spark, odd_dir, monkeypatch):
    labelled_df = Tables(spark, odd_dir).labelled
    expected_df = with_folds(labelled_df)
    monkeypatch.setattr("holdfast.operators.folds.ROWS_PER_TASK", 2)
    assert with_folds(labelled_df).exceptAll(expected_df).isEmpty()


def test_different_seeds_produce_different_folds(spark):
    df = spark.range(100).selectExpr("id AS customer_id", "int(id % 2) AS churn")
    assert to_sorted_rows(with_folds(df, seed=1)) != to_sorted_rows(
        with_folds(df, seed=2)
    )


@pytest.mark.parametrize("label", [2, None])
def test_labels_must_be_zero_or_one(spark, label):
    with pytest.raises(InputError, match="1 rows have a churn other than 0 or 1"):
        with_folds(
            spark.createDataFrame([(1, 0), (2, label)], "customer_id bigint, churn int")
        )
