from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import ModelFitError
from holdfast.models import coefficients, effects, validation
from holdfast.models.classifiers import Boosting
from holdfast.models.validation import Training
from holdfast.plans import follow_up, retention
from holdfast.sources.tables import Tables
from tests.odd_tables import EdgeCaseTableGenerator, write_tables

FAST_TRAINING = Training(Boosting(trees=10, max_depth=4))


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


@pytest.fixture(scope="module")
def noisy_dir(tmp_path_factory):
    """Write 1,500 customers with noisy churn driven by a numeric and a categorical feature."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=1500)
    tier = rng.choice(["a", "b", None], 1500)
    churn = rng.random(1500) < sigmoid(3 * x + 2 * (tier == "b") - 3.5)
    data_dir = tmp_path_factory.mktemp("noisy")
    customers_pdf = pd.DataFrame({"x": x, "tier": tier, "churn": churn.astype("int32")})
    customers_pdf.assign(customer_id=range(1500)).to_parquet(
        data_dir / "labelled_customers.parquet"
    )
    return str(data_dir)


@pytest.fixture
def tasks_by_fit(monkeypatch) -> list[int]:
    """Record each GBT fit's partition count, sized so a standalone fit on 1,500 rows uses 12."""
    original_fit, partition_counts = Boosting.fit, []

    def fit_spy(config, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(config, df)

    monkeypatch.setattr(validation, "ROWS_PER_SQUARED_TASK", 11)
    monkeypatch.setattr(Boosting, "fit", fit_spy)
    return partition_counts


def test_logistic_fit_raises_on_non_convergence_or_single_class(spark, data_root):
    labelled_df = Tables(spark, str(data_root / "sf0.001")).labelled
    one_iteration_config = replace(coefficients.HIGH_PRECISION_CONFIG, max_iterations=1)
    with pytest.raises(ModelFitError, match="did not converge"):
        coefficients.driver_coefficients(labelled_df, logistic=one_iteration_config)
    with pytest.raises(ModelFitError, match="both classes"):
        coefficients.driver_coefficients(labelled_df.where("churn = 0"))


@pytest.mark.parametrize("strength", [0.8, 0.0])
def test_adjusted_effect_corrects_for_confounding_by_risk(spark, strength):
    rng = np.random.default_rng(0)
    risk = rng.normal(size=12_000)
    is_treated = rng.random(12_000) < sigmoid(1.5 * risk - 1)
    baseline_prob = sigmoid(2 * risk - 1)
    churn_prob = sigmoid(2 * risk - 1 - strength * is_treated)
    customers_pdf = pd.DataFrame(
        {
            "customer_id": range(12_000),
            "risk": np.sinh(risk),
            "offers": is_treated.astype(int),
            "avg_monthly_balance": 1000.0,
            "churn": (rng.random(12_000) < churn_prob).astype(int),
        }
    )
    programs = [
        effects.TreatmentProgram("offer", "true", "offers > 0", ["offers"]),
        effects.TreatmentProgram("unused", "true", "offers > 9", ["offers"]),
    ]
    estimates_df = effects.estimate_program_effects(
        spark.createDataFrame(customers_pdf), programs
    )
    offer, unused = sorted(estimates_df.collect())
    true_effect = (churn_prob - baseline_prob)[is_treated].mean()
    assert offer.naive_effect > 0.1
    assert offer.effect_low < true_effect < offer.effect_high
    assert (offer.effect_high < 0) == (strength > 0)
    true_deposits_saved = -1000 * true_effect * is_treated.sum()
    assert offer.deposits_saved_low < true_deposits_saved < offer.deposits_saved_high
    assert 100 < offer.comparable_rows < (~is_treated).sum() / 2
    assert offer.effect_high - offer.effect_low < 0.08
    assert offer.churners_saved == pytest.approx(
        -offer.adjusted_effect * is_treated.sum()
    )
    assert offer.deposits_saved == pytest.approx(1000 * offer.churners_saved)
    assert (unused.treated_rows, unused.adjusted_effect, unused.churners_saved) == (
        0,
        None,
        None,
    )


def test_resolving_complaints_reduces_churn_in_sample_tables(spark, data_root):
    result_df = retention.retention_program_effect(spark, str(data_root / "sf0.001"))
    complaints, offers = sorted(result_df.collect())
    assert (
        complaints.effect_low < complaints.adjusted_effect < complaints.effect_high < 0
    )
    assert offers.naive_effect > offers.adjusted_effect
    assert (
        offers.deposits_saved_low < offers.deposits_saved < offers.deposits_saved_high
    )
    assert 0 < offers.comparable_rows <= offers.eligible_rows - offers.treated_rows


def test_dated_program_effect_avoids_reverse_causality(spark, tmp_path):
    """Every second customer gets an offer and an early resolution, with no effect on churn."""
    customers, events, closures = [], [], []

    def add_event(customer_id, event_type, month):
        event_time = pd.Timestamp(2025, month, 1, tz="UTC")
        events.append(
            {
                "customer_id": customer_id,
                "case_id": customer_id,
                "event_type": event_type,
                "occurred_at": event_time,
            }
        )
        return event_time

    for customer_id in range(400):
        customers.append(
            {
                "customer_id": customer_id,
                "age": 20 + customer_id % 7,
                "avg_monthly_balance": 10.0,
            }
        )
        add_event(customer_id, "complaint_opened", 2)
        churn_month = {0: 4, 1: 5}.get(customer_id // 2 % 5)
        for month in filter(None, (3 * (customer_id % 2), churn_month)):
            add_event(customer_id, "complaint_resolved", month)
            event_time = add_event(customer_id, "offer_sent", month)
        if churn_month:
            closures.append({"customer_id": customer_id, "closed_at": event_time})
    write_tables(
        tmp_path,
        scoring_customers=customers,
        model_nodes=EdgeCaseTableGenerator().model(),
    )
    data_dir = write_tables(tmp_path, service_events=events, account_closures=closures)
    for row in follow_up.dated_program_effect(spark, data_dir).collect():
        assert row[1:6] == (320, 160, 0.25, 0.25, 0.0)
        assert row.effect_low < 0 < row.effect_high
