import math
from itertools import product

import numpy as np

from holdfast.functions.decisions import Costs
from holdfast.plans import thresholds
from holdfast.plans.stored_model import top_drivers
from tests.comparing import assert_rows, to_sorted_rows
from tests.odd_tables import write_tables


def make_backtest_rows(*groups, model="production"):
    """Build backtest rows from (row count, churn, probability) tuples."""
    return [
        {
            "customer_id": 1,
            "model_name": model,
            "fold": 1,
            "churn": churn,
            "probability": p,
        }
        for count, churn, p in groups
        for _ in range(count)
    ]


PORTFOLIO_SCORES = make_backtest_rows(
    (1291, 1, 0.9), (11, 1, 0.0315), (1, 0, 0.7), (29, 0, 0.2), (6769, 0, 0.0305)
)


def test_cost_report_matches_hand_calculated_values(spark, tmp_path):
    input_dir = write_tables(tmp_path, holdout_scores=PORTFOLIO_SCORES)
    report_df = thresholds.executive_cost_report(spark, input_dir)
    assert_rows(
        report_df.drop("model_name"),
        [
            ("default", 0.5, 6798, 1, 11, 1291, 440_500, 2582 / 2594, 0, 0.0),
            (
                "tuned",
                0.031,
                6769,
                30,
                0,
                1302,
                15_000,
                2604 / 2634,
                425_500,
                425_500 / 4405,
            ),
        ],
    )


def test_best_threshold_picks_lowest_on_ties_and_is_stored_with_costs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        holdout_scores=make_backtest_rows((1, 1, 0.7), (3, 0, 0.8), (1, 0, 0.2)),
    )
    output_dir = str(tmp_path / "out")
    best = thresholds.best_threshold(spark, input_dir, output_dir).first()
    assert (best.step_no, best.tied_steps, best.cost) == (201, 499, 1500)

    thresholds.best_threshold(
        spark, input_dir, output_dir, Costs(missed_churner=1, needless_offer=2)
    )
    stored_df = spark.read.parquet(f"{output_dir}/thresholds")
    assert_rows(
        stored_df.select("step_no", "cost", "fn_cost", "fp_cost"), [(801, 1, 1, 2)]
    )


def test_savings_pct_is_null_when_default_cost_is_zero(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, holdout_scores=make_backtest_rows((2, 1, 1.0), (2, 0, 0.0))
    )
    report_df = thresholds.executive_cost_report(spark, input_dir)
    assert_rows(report_df.select("savings", "savings_pct"), [(0, None), (0, None)])


def exact_bootstrap_savings_quantile(num_rows, positives, negatives, sign, quantile):
    """Compute an exact quantile of the bootstrap savings by summing the trinomial distribution."""
    outcomes = []
    for tp, fp in product(range(num_rows + 1), repeat=2):
        unchanged = num_rows - tp - fp
        if unchanged >= 0:
            coefficient = math.comb(num_rows, tp) * math.comb(num_rows - tp, fp)
            weight = (
                positives**tp
                * negatives**fp
                * (num_rows - positives - negatives) ** unchanged
            )
            outcomes.append(
                (
                    sign * (40_000 * tp - 500 * fp),
                    coefficient * weight / num_rows**num_rows,
                )
            )
    savings, probabilities = zip(*sorted(outcomes))
    return savings[np.searchsorted(np.cumsum(probabilities), quantile)]


def test_savings_interval_matches_exact_bootstrap_distribution(spark, tmp_path):
    lowered = make_backtest_rows(
        (9, 1, 0.9), (6, 1, 0.2), (25, 0, 0.3), (60, 0, 0.1), model="lowered"
    )
    raised = make_backtest_rows(
        (10, 1, 0.9), (12, 0, 0.7), (28, 0, 0.1), model="raised"
    )
    input_dir = write_tables(
        tmp_path, holdout_scores=lowered + raised + make_backtest_rows((1, 1, 0.9))
    )
    result = to_sorted_rows(thresholds.savings_confidence_interval(spark, input_dir))
    bootstrap_params = {
        "lowered": (100, 6, 25, 1),
        "raised": (50, 0, 12, -1),
        "production": (1, 0, 0, 1),
    }
    assert [row[2] for row in result] == [227_500, 0, 6_000]
    for model, _, _, ci_low, ci_high in result:
        quantiles = [
            exact_bootstrap_savings_quantile(*bootstrap_params[model], q)
            for q in (0.01, 0.05, 0.95, 0.99)
        ]
        assert quantiles[0] <= ci_low <= quantiles[1]
        assert quantiles[2] <= ci_high <= quantiles[3]
    assert (
        to_sorted_rows(thresholds.savings_confidence_interval(spark, input_dir))
        == result
    )
