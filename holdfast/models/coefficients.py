"""Estimate the effects of churn drivers using logistic regression on standardised features."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import ModelFitError
from holdfast.features import LABEL_COL, require_columns
from holdfast.functions.values import nan_to_null, quoted
from holdfast.models.classifiers import LogisticRegressionConfig, with_probability
from holdfast.models.inputs import LINEAR_FEATURES_COL
from holdfast.operators.folds import count_rows_by_class
from holdfast.operators.frames import create_literal_df
from holdfast.operators.profiling import numeric_profile

# Column names of the ten known churn drivers.
KNOWN_DRIVERS = (
    "unresolved_complaint_count",
    "balance_decline_percentage",
    "total_digital_logins",
    "relationship_manager_interaction_count",
    "total_trans_count",
    "escalation_count",
    "avg_monthly_balance",
    "campaign_response_count",
    "cash_withdrawal_count",
    "emi_payment_delay_count",
)

HIGH_PRECISION_CONFIG = LogisticRegressionConfig(
    penalty=1.0, standardise=False, max_iterations=200, tolerance=1e-10
)

# Convergence tolerance: the maximum distance of any coefficient from the optimum.
MAX_DISTANCE_TO_OPTIMUM = 1e-3


def driver_coefficients(
    labelled_df: DataFrame,
    drivers: Sequence[str] = KNOWN_DRIVERS,
    logistic: LogisticRegressionConfig = HIGH_PRECISION_CONFIG,
) -> DataFrame:
    """Return ``coefficient`` and ``odds_ratio`` for each standardised driver and the intercept.

    MLlib stops when the loss plateaus, which does not guarantee that the coefficients have
    converged. One Newton step from its solution measures the remaining error and corrects it.
    """
    require_columns(labelled_df, [*drivers, LABEL_COL], "The labelled table")
    if not all(count_rows_by_class(labelled_df).values()):
        raise ModelFitError(
            "The logistic fit cannot converge without rows of both classes."
        )
    train_df = _standardise_drivers(labelled_df, drivers)
    model = logistic.fit(train_df)
    coefficients = np.append(model.coefficients.toArray(), model.intercept)
    step = _newton_step(
        with_probability(model, train_df, "p"), coefficients, logistic.penalty
    )
    if not np.abs(step).max() <= MAX_DISTANCE_TO_OPTIMUM:
        raise ModelFitError(
            f"The logistic fit did not converge in {logistic.max_iterations} steps."
        )
    terms = [
        {"term": term, "coefficient": float(coefficient)}
        for term, coefficient in zip([*drivers, "intercept"], coefficients - step)
    ]
    coefficients_df = create_literal_df(
        labelled_df.sparkSession, terms, "term string, coefficient double"
    )
    return coefficients_df.withColumn("odds_ratio", F.exp("coefficient"))


def _standardise_drivers(labelled_df: DataFrame, drivers: Sequence[str]) -> DataFrame:
    """Return the label and the drivers' z-scores, as both the array ``z`` and a feature vector."""
    profile = numeric_profile(labelled_df.select(*map(quoted, drivers)))
    moments = {
        row.feature_name: (row.mean_value, row.std_value) for row in profile.collect()
    }
    z_scores = []
    for name in drivers:
        mean, stddev = moments[name]
        z_score = (nan_to_null(quoted(name)) - mean) / stddev if stddev else F.lit(None)
        z_scores.append(F.coalesce(z_score, F.lit(0.0)))
    return labelled_df.select(LABEL_COL, F.array(*z_scores).alias("z")).withColumn(
        LINEAR_FEATURES_COL, array_to_vector(F.col("z"))
    )


def _newton_step(
    scored_df: DataFrame, coefficients: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the inverse Hessian times the penalised loss gradient, aggregating in one pass."""
    num_terms = len(coefficients)
    terms = scored_df.selectExpr(
        f"p - {LABEL_COL} AS error", "p * (1 - p) AS weight", "z || array(1D) x"
    )
    sums = (
        terms.select("*", F.posexplode("x").alias("term", "value"))
        .groupBy("term")
        .agg(
            F.expr("sum(error * value) AS gradient"),
            F.array(
                *(F.expr(f"sum(weight * value * x[{k}])") for k in range(num_terms))
            ).alias("row"),
        )
    )
    _, gradient, hessian = map(np.array, zip(*sorted(sums.collect())))
    penalties = np.append(np.full(num_terms - 1, penalty), 0.0)
    return np.linalg.solve(
        hessian + np.diag(penalties), gradient + penalties * coefficients
    )
