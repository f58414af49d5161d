"""Jobs that evaluate live scores against subsequent customer outcomes."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.effects import DATED_PROGRAMS, estimate_program_effects
from holdfast.models.ensemble import TreeEnsemble
from holdfast.operators import follow_up
from holdfast.sources.tables import Tables
from holdfast.workspace import checkpoint


def complaint_sla_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise resolution times by the customer's risk level when the complaint was opened."""
    tables = Tables(spark, data_dir)
    cases = follow_up.build_complaint_cases(tables.service_events)
    return follow_up.summarise_resolution_times(
        follow_up.with_risk_at_opening(cases, tables.feed)
    )


def churn_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether live scores flagged each churned customer, and with what lead time."""
    tables = Tables(spark, data_dir)
    return follow_up.warnings_before_closure(tables.closures, tables.feed)


def dated_program_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of one quarter's resolved complaints and offers on later closures.

    Offers target likely churners, so the stored model's score is also included as a covariate.
    """
    tables = Tables(spark, data_dir)
    scored = TreeEnsemble.load(spark, data_dir).score(
        tables.scoring, tables.scoring.columns
    )
    customers = checkpoint(scored.drop("churn_prediction"))
    cohort = follow_up.build_landmark_cohort(
        customers, tables.service_events, tables.closures
    )
    return estimate_program_effects(cohort, DATED_PROGRAMS)
