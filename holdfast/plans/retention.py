"""Jobs that derive retention actions from churn scores and customer behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.decisions import Costs
from holdfast.models.effects import estimate_program_effects
from holdfast.operators import retention
from holdfast.operators.retention import PortfolioThresholds
from holdfast.sources.sinks import Output
from holdfast.sources.tables import PRODUCTION_MODEL, Tables


def rule_open_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select high-risk customers with an unresolved complaint for the senior resolution desk."""
    tables = Tables(spark, data_dir)
    return retention.select_complaint_escalations(tables.scoring, tables.published)


def rule_balance_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customers whose balance fell by more than 15% for a deposit incentive."""
    return retention.select_deposit_offer_targets(Tables(spark, data_dir).scoring)


def rule_low_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customers with fewer digital logins than the portfolio average for re-engagement."""
    tables = Tables(spark, data_dir)
    return retention.select_reengagement_targets(
        tables.scoring, PortfolioThresholds(tables.labelled)
    )


def rule_rm_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select high-value customers with above-average escalations for relationship manager calls."""
    tables = Tables(spark, data_dir)
    return retention.select_manager_call_targets(
        tables.scoring, PortfolioThresholds(tables.labelled)
    )


def retention_action_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per customer with all four rule flags, plus a customer list per action."""
    tables = Tables(spark, data_dir)
    output = Output.of(spark, output_dir, "retention_action_plan")
    plan = retention.build_action_plan(
        tables.scoring, tables.published, PortfolioThresholds(tables.labelled)
    )
    stored_plan = output.table("plan", plan)
    output.table("lists", retention.unpivot_action_plan(stored_plan), ["action"])
    return stored_plan


def rule_backtest(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Backtest the retention rules against known churners, individually and combined."""
    tables = Tables(spark, data_dir)
    production_scores = tables.backtest.filter(F.col("model_name") == PRODUCTION_MODEL)
    predictions = production_scores.withColumnRenamed(
        "probability", "churn_probability"
    )
    return retention.backtest(predictions, PortfolioThresholds(tables.labelled), costs)


def balance_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up deposits at risk by segment and risk level, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return retention.balance_at_risk(tables.scoring, tables.published)


def retention_program_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of complaint resolution and offers on churn and deposits."""
    return estimate_program_effects(Tables(spark, data_dir).labelled)
