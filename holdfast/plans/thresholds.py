"""Jobs that evaluate decision thresholds on backtest scores and select the minimum-cost one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import ID_COL, LABEL_COL
from holdfast.functions.decisions import (
    DEFAULT_THRESHOLD,
    DEPLOYED_THRESHOLD,
    Costs,
    apply_threshold,
)
from holdfast.functions.values import is_probability
from holdfast.operators import customers, ranking, thresholds
from holdfast.operators.bootstrap import with_savings_interval
from holdfast.operators.joins import lookup_join
from holdfast.sources.sinks import Output
from holdfast.sources.tables import PRODUCTION_MODEL, Tables

# Unit costs evaluated in the sensitivity analysis, in rupees.
FN_COSTS = (10_000, 20_000, 40_000, 80_000)
FP_COSTS = (250, 500, 1_000, 2_000)


def _tune_on_backtest(tables: Tables, costs: Costs) -> DataFrame:
    return thresholds.tune_thresholds(
        thresholds.step_counts(tables.backtest), costs=costs
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Compute confusion counts, cost and F1 per model at all 1,001 candidate thresholds."""
    return thresholds.sweep_thresholds(
        thresholds.step_counts(Tables(spark, data_dir).backtest), costs=costs
    )


def confusion_at_threshold(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Compute confusion counts, cost and F1 per model and fold at the default and deployed thresholds."""
    policies = {"default": DEFAULT_THRESHOLD, "deployed": DEPLOYED_THRESHOLD}
    scores = Tables(spark, data_dir).backtest
    return thresholds.evaluate_policies(scores, ["model_name", "fold"], policies, costs)


def best_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: Costs = Costs(),
) -> DataFrame:
    """Find each model's minimum-cost threshold and save it with its unit costs for later scoring."""
    best_thresholds = _tune_on_backtest(Tables(spark, data_dir), costs).select(
        "model_name",
        "step_no",
        "threshold",
        "tied_steps",
        *(
            F.col(f"tuned_{metric}").alias(metric)
            for metric in ("fn", "fp", "cost", "f1")
        ),
        F.lit(costs.missed_churner).alias("fn_cost"),
        F.lit(costs.needless_offer).alias("fp_cost"),
    )
    saved_df = Output.of(spark, output_dir, "best_threshold").table(
        "thresholds", best_thresholds
    )
    return saved_df.drop("fn_cost", "fp_cost")


def executive_cost_report(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Compare each model's default and tuned thresholds and report the savings."""
    return thresholds.unpivot_policies(
        _tune_on_backtest(Tables(spark, data_dir), costs)
    )


def gridless_best_threshold(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Find each model's minimum-cost threshold over all its scores, and the grid's excess cost."""
    tables = Tables(spark, data_dir)
    grid_costs = _tune_on_backtest(tables, costs).selectExpr(
        "model_name", "tuned_cost AS grid_cost"
    )
    return (
        ranking.find_min_cost_threshold(
            ranking.cumulative_score_counts(tables.backtest), costs=costs
        )
        .join(grid_costs, "model_name")
        .withColumn("grid_loss", F.col("grid_cost") - F.col("cost"))
    )


def apply_tuned_threshold(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Reclassify the published scores at the tuned threshold and flag changed predictions."""
    tables = Tables(spark, data_dir)
    counts = thresholds.compute_model_step_counts(tables.backtest, PRODUCTION_MODEL)
    threshold = (
        thresholds.tune_thresholds(counts, costs=costs).select("threshold").first()[0]
    )
    prediction = apply_threshold("churn_probability", threshold)
    valid_scores = tables.published.filter(
        F.col(ID_COL).isNotNull() & is_probability("churn_probability")
    )
    return valid_scores.select(
        "line_no",
        ID_COL,
        prediction.alias("churn_prediction"),
        "churn_probability",
        F.lit(threshold).alias("threshold"),
        (~prediction.eqNullSafe(F.col("churn_prediction"))).alias("changed"),
    )


def nested_threshold_cost(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Estimate unbiased savings by evaluating each fold at a threshold tuned on the other folds."""
    return thresholds.cross_validate_thresholds(Tables(spark, data_dir).backtest, costs)


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's best threshold and savings under alternative unit costs."""
    counts = thresholds.step_counts(Tables(spark, data_dir).backtest)
    return thresholds.tune_per_cost_pair(counts, FN_COSTS, FP_COSTS).selectExpr(
        "model_name",
        "fn_cost",
        "fp_cost",
        "threshold",
        "tuned_fn AS fn",
        "tuned_fp AS fp",
        "tuned_cost",
        "default_cost",
        "savings",
    )


def branch_thresholds(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Tune a threshold per branch and compare its cost with that of the bank-wide threshold."""
    tables = Tables(spark, data_dir)
    scores = customers.with_category(tables.backtest, tables.labelled, "branch_code")
    return thresholds.tune_per_unit(
        scores, "branch_code", _tune_on_backtest(tables, costs), costs
    )


def missed_churners(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Return false negatives at the default threshold, flagging those the tuned threshold detects."""
    tables = Tables(spark, data_dir)
    false_negatives = (
        tables.backtest.filter(
            (F.col(LABEL_COL) == 1) & (F.col("probability") < DEFAULT_THRESHOLD)
        )
        .groupBy("model_name", ID_COL)
        .agg(F.min("probability").alias("probability"))
        .join(
            tables.labelled.groupBy(ID_COL).agg(customers.max_balance()), ID_COL, "left"
        )
    )
    tuned_thresholds = _tune_on_backtest(tables, costs).select(
        "model_name", "threshold"
    )
    return lookup_join(false_negatives, tuned_thresholds, "model_name").select(
        "model_name",
        ID_COL,
        "probability",
        (F.col("probability") >= F.col("threshold")).alias("caught_when_tuned"),
        customers.BALANCE_COL,
    )


def savings_confidence_interval(
    spark: SparkSession, data_dir: str, costs: Costs = Costs()
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's savings at its tuned threshold."""
    intervals = with_savings_interval(
        _tune_on_backtest(Tables(spark, data_dir), costs), costs
    )
    return intervals.select(
        "model_name", "threshold", "savings", "savings_low", "savings_high"
    )
