import numpy as np
import pandas as pd
import pytest

from holdfast.operators import ranking
from holdfast.plans import metrics
from tests.comparing import assert_rows, to_sorted_rows
from tests.odd_tables import write_tables


def backtest(model, labels, probabilities, fold=1):
    return [
        {
            "customer_id": 1,
            "model_name": model,
            "fold": fold,
            "churn": int(y),
            "probability": p,
        }
        for y, p in zip(labels, probabilities)
    ]


def test_tied_models_rank_by_name_and_gain_is_null_without_production_model(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    folds = [(rng.random(30) < 0.3, rng.random(30)) for _ in range(5)]
    rows = [
        r
        for name in "bBa"
        for i, f in enumerate(folds)
        for r in backtest(name, *f, i + 1)
    ]
    leaderboard_df = metrics.model_leaderboard(
        spark, write_tables(tmp_path, holdout_scores=rows)
    )
    assert_rows(
        leaderboard_df.select("model_name", "model_rank", "gain_over_production"),
        [("B", 1, None), ("a", 2, None), ("b", 3, None)],
    )


def test_approx_metrics_are_within_tolerance_across_score_distributions(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    num_rows = 40_000
    churn = rng.random(num_rows) < 0.3
    scores = 1 / (1 + np.exp(-(rng.normal(size=num_rows) + 1.5 * churn)))
    rare_churn = np.isin(np.argsort(np.argsort(-scores)), [1, 2, 40, 3000])
    rows = [
        *backtest("spread", churn, scores),
        *backtest("near_zero", churn, scores * 1e-250),
        *backtest("near_one", churn, 1 - (1 - scores) * 1e-11),
        *backtest(
            "one_large_tie", churn, np.where(rng.random(num_rows) < 0.4, 0.6, scores)
        ),
        *backtest("rare_churners", rare_churn, scores),
        *backtest("no_churners", [0] * 5, scores),
    ]
    input_dir = write_tables(tmp_path, holdout_scores=rows)
    exact_metrics = to_sorted_rows(
        metrics.pooled_ranking_metrics(spark, input_dir).drop("no_skill")
    )
    approx_metrics = to_sorted_rows(metrics.approx_ranking_metrics(spark, input_dir))
    assert approx_metrics == [pytest.approx(row, abs=0.002) for row in exact_metrics]
