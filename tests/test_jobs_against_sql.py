"""Check that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from holdfast.cli import discover_jobs
from holdfast.plans import (
    dashboard_sql,
    deliveries_sql,
    follow_up_sql,
    metrics_sql,
    predictions_sql,
    preparation_sql,
    profiling_sql,
    retention_sql,
    stored_model_sql,
    thresholds_sql,
)
from holdfast.streaming import results_sql
from tests.comparing import assert_matches_sql
from tests.odd_tables import SCHEMAS, write_tables

JOBS = discover_jobs()
BATCH_SQL = {
    name: getattr(module, name.upper())
    for module in (
        dashboard_sql,
        deliveries_sql,
        follow_up_sql,
        metrics_sql,
        predictions_sql,
        preparation_sql,
        profiling_sql,
        retention_sql,
        stored_model_sql,
        thresholds_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}
STREAM_SQL = {
    "stream_score_customers": results_sql.SCORED_CUSTOMERS,
    "stream_input_monitor": results_sql.INPUT_COUNTS,
    "stream_daily_risk_counts": results_sql.DAILY_RISK_COUNTS,
    "stream_current_risk": results_sql.CURRENT_RISK,
    "stream_complaint_escalations": results_sql.COMPLAINT_ESCALATIONS,
    "stream_dashboard_kpis": results_sql.DASHBOARD_KPIS,
    "stream_threshold_tuning": results_sql.CURRENT_THRESHOLDS,
}
SQL = BATCH_SQL | STREAM_SQL

# Jobs that switch to range partitioning, key salting or non-broadcast joins on large inputs.
SIZE_DEPENDENT_JOBS = [
    "average_precision_by_fold",
    "branch_thresholds",
    "campaign_gains",
    "category_dictionary",
    "churn_warning_lead_time",
    "complaint_sla_by_risk",
    "feature_churn_contrast",
    "feature_drift",
    "gridless_best_threshold",
    "missed_churners",
    "ordinal_encode",
    "pooled_ranking_metrics",
    "pr_curve",
    "roc_curve",
    "rule_rm_outreach",
    "segment_model_quality",
    "unseen_categories",
]

# Jobs that must return a row per feature, rule or grid point even with no matching input rows.
FIXED_SHAPE_JOBS = [
    "balance_at_risk",
    "feature_churn_contrast",
    "feature_drift",
    "feature_roles",
    "null_profile",
    "numeric_profile",
    "rule_backtest",
    "stream_dashboard_kpis",
    "stream_input_monitor",
]


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(JOBS[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize("name", BATCH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), SQL[name], odd_dir)


@pytest.mark.parametrize("name", FIXED_SHAPE_JOBS)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **{table: [] for table in SCHEMAS})
    assert_matches_sql(JOBS[name](spark, data_dir), SQL[name], data_dir)
