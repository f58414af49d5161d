"""Test calibration and correlations against reference implementations."""

import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from holdfast.models import calibration
from holdfast.operators.correlation import pairwise_correlations
from holdfast.plans.profiling import feature_correlations
from tests.odd_tables import write_tables


def reference_isotonic_fit(scores: pd.DataFrame) -> pd.Series:
    """Fit an isotonic regression of churn on probability using the max-min formula."""
    totals = scores.groupby("probability").churn.agg(["sum", "size"])
    cum_churners, cum_rows = (np.append(0, totals[name].cumsum()) for name in totals)
    indices = range(len(totals))
    rates = [
        (cum_churners[i + 1 :] - cum_churners[i]) / (cum_rows[i + 1 :] - cum_rows[i])
        for i in indices
    ]
    fitted = [max(rates[i][j - i :].min() for i in range(j + 1)) for j in indices]
    return pd.Series(fitted, totals.index)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_correlations_match_pandas(spark, data_root, odd_dir, tmp_path, tables):
    input_dirs = {"sample": data_root / "sf0.01", "odd": odd_dir}
    input_dir = str(
        input_dirs.get(tables) or write_tables(tmp_path, labelled_customers=[])
    )
    customers = pd.read_parquet(f"{input_dir}/labelled_customers.parquet")
    numeric_features = customers.select_dtypes("number").drop(
        columns=["customer_id", "churn"]
    )
    non_null = numeric_features.notna().astype(int)
    pearson = numeric_features.corr()
    pair_counts = non_null.T @ non_null
    result = feature_correlations(spark, input_dir).collect()
    assert len({(a, b) for a, b, *_ in result if a < b}) == len(result) == 82 * 81 / 2
    for a, b, num_rows, correlation in result:
        expected = (
            None if np.isnan(pearson[a][b]) else pytest.approx(pearson[a][b], abs=1e-11)
        )
        assert (num_rows, correlation) == (pair_counts[a][b], expected)


def test_correlations_keep_precision_with_large_means_and_unpaired_outliers(spark):
    rng = random.Random(0)
    pairs = [
        (10**9 + (x := rng.randrange(9)), x + rng.randrange(9)) for _ in range(300)
    ]
    rows = [(float(a), float(b), 0.1) for a, b in pairs] + [
        (1e15, None, 7.0),
        (None, -1e15, None),
    ]
    customers_df = spark.createDataFrame(rows, ["a", "b", "c"]).repartition(7)
    a, b = (
        np.array(values, object) - Fraction(sum(values), len(values))
        for values in zip(*pairs)
    )
    expected = float(a @ b) / float((a @ a) * (b @ b)) ** 0.5
    ab_row, _, bc_row = sorted(pairwise_correlations(customers_df).collect())
    assert ab_row == ("a", "b", 300, pytest.approx(expected, abs=1e-8))
    assert bc_row == ("b", "c", 300, None)
