"""Jobs that compute ranking metrics for the backtested churn models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.decisions import DEPLOYED_THRESHOLD, Costs
from holdfast.operators import customers, distributions, ranking
from holdfast.sources.tables import PRODUCTION_MODEL, Tables
from holdfast.workspace import checkpoint


def _load_cumulative_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.cumulative_score_counts(Tables(spark, data_dir).backtest)


def pooled_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, ROC AUC and no-skill baseline over all folds."""
    return ranking.ranking_metrics(_load_cumulative_score_counts(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate average precision and ROC AUC to within 0.005, without sorting the scores."""
    cumulative_counts = ranking.approx_cumulative_score_counts(
        Tables(spark, data_dir).backtest
    )
    return ranking.ranking_metrics(cumulative_counts).selectExpr(
        "model_name",
        "row_count",
        "churners",
        "average_precision AS approx_average_precision",
        "roc_auc AS approx_roc_auc",
    )


def average_precision_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, the primary metric, for each model and fold."""
    group_cols = ["model_name", "fold"]
    metrics = ranking.ranking_metrics_from_scores(
        Tables(spark, data_dir).backtest, group_cols
    )
    return metrics.select(*group_cols, "row_count", "churners", "average_precision")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean average precision and report their gain over the production model."""
    summary = checkpoint(ranking.fold_summary(Tables(spark, data_dir).backtest))
    mean_pr_auc = F.col("mean_pr_auc")
    production_pr_auc = (
        summary.filter(F.col("model_name") == PRODUCTION_MODEL)
        .select(mean_pr_auc)
        .scalar()
    )
    return ranking.with_model_rank(summary).withColumn(
        "gain_over_production", mean_pr_auc - production_pr_auc
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping evenly spaced collinear points."""
    return ranking.roc_points(_load_cumulative_score_counts(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve, including thresholds."""
    return ranking.pr_points(_load_cumulative_score_counts(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed churn rates in ten bins."""
    return distributions.calibration(Tables(spark, data_dir).backtest)


def campaign_gains(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Compute cumulative churners reached and campaign cost by decile, highest risk first."""
    return ranking.gains_by_decile(
        _load_cumulative_score_counts(spark, data_dir), costs=costs
    )


def segment_model_quality(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Compute average precision and misclassification cost per model and customer segment."""
    tables = Tables(spark, data_dir)
    group_cols = ["model_name", "customer_segment"]
    scores = customers.with_category(
        tables.backtest, tables.labelled, "customer_segment"
    )
    cumulative_counts = ranking.cumulative_score_counts(
        scores, group_cols, read_once=True
    )
    metrics = ranking.ranking_metrics(
        cumulative_counts,
        group_cols,
        *ranking.errors_at_threshold(DEPLOYED_THRESHOLD, costs)
    )
    return metrics.drop("no_skill", "roc_auc")
