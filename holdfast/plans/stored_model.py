"""Scoring and explainability jobs for a stored gradient-boosted tree model.

The model is loaded from the input tables or, if given, from ``model_dir``: either a trained model
export or the model promotion directory. ``threshold`` defaults to the model's own threshold.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.features import ID_COL
from holdfast.functions.decisions import Costs
from holdfast.models import explain
from holdfast.models.ensemble import TreeEnsemble
from holdfast.operators import importance
from holdfast.operators.frames import ensure_min_partitions
from holdfast.plans.predictions import publish
from holdfast.sources.sinks import Output
from holdfast.sources.tables import Tables


def stored_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all customers with the stored model and publish the validated predictions as CSV."""
    tables = Tables(spark, data_dir)
    output = Output.of(spark, output_dir, "stored_model_scores")
    model = TreeEnsemble.load(spark, model_dir or data_dir)
    return publish(
        model.score(tables.scoring, [ID_COL], threshold), tables.scoring.count(), output
    )


def stored_model_staged_loss(
    spark: SparkSession,
    data_dir: str,
    threshold: float | None = None,
    costs: Costs = Costs(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the stored model's log loss and misclassification cost at each boosting stage."""
    model = TreeEnsemble.load(spark, model_dir or data_dir)
    return explain.compute_staged_loss(
        model, ensure_min_partitions(Tables(spark, data_dir).labelled), threshold, costs
    )


def customer_risk_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the three largest positive feature contributions for each high-risk customer."""
    model = TreeEnsemble.load(spark, model_dir or data_dir)
    return explain.explain_churn_risk(
        model, ensure_min_partitions(Tables(spark, data_dir).scoring)
    )


def complaint_resolution_what_if(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the reduction in predicted churn per segment if all complaints were resolved."""
    model = TreeEnsemble.load(spark, model_dir or data_dir)
    return explain.simulate_complaint_resolution(model, Tables(spark, data_dir).scoring)


def driver_response_curves(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the partial dependence of predicted churn on each top driver."""
    model = TreeEnsemble.load(spark, model_dir or data_dir)
    return explain.compute_partial_dependence(model, Tables(spark, data_dir).scoring)


def top_drivers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the stored model's top ten features by gain importance, with readable labels."""
    tables = Tables(spark, data_dir)
    model = TreeEnsemble.load(spark, model_dir or data_dir)
    top_features = importance.select_top_drivers(
        importance.compute_gain_importance(model.nodes)
    )
    return importance.with_catalog(top_features, tables.catalog).select(
        "driver_rank",
        "feature_name",
        "readable_label",
        "splits",
        "importance",
        "is_leading",
        "is_major",
    )


def importance_by_feature_group(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate the stored model's gain importance by feature group (banking domain)."""
    tables = Tables(spark, data_dir)
    model = TreeEnsemble.load(spark, model_dir or data_dir)
    return importance.by_group(
        importance.compute_gain_importance(model.nodes), tables.catalog
    )
