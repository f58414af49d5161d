"""Confusion counts and business cost per candidate threshold, and minimum-cost threshold tuning.

Scores are rows with ``churn`` and a ``probability`` in [0, 1]. A single pass aggregates them into
*step counts*, at most one row per group and grid step. Later stages operate on those counts, so
the compute cost of tuning depends on neither the number of candidates nor the group size.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.decisions import (
    DEFAULT_THRESHOLD,
    Costs,
    ThresholdGrid,
    f1_score,
)
from holdfast.functions.values import percentage
from holdfast.operators.frames import create_literal_df
from holdfast.operators.joins import lookup_join

BY_MODEL = ("model_name",)
STEP_COUNTS_SCHEMA = "model_name string, step_no int, churners bigint, actives bigint"
METRIC_COLUMNS = ("tn", "fp", "fn", "tp", "cost", "f1")


def step_counts(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Count churners and active customers by group and the highest grid step that flags them."""
    step = grid.last_flagging_step(F.col("probability"))
    return scores.groupBy(*by, step.alias("step_no")).agg(
        F.count_if(F.col("churn") == 1).alias("churners"),
        F.count_if(F.col("churn") == 0).alias("actives"),
    )


def compute_model_step_counts(
    scores: DataFrame, model_name: str, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Compute step counts for one model. If it has no scores, every threshold has zero cost."""
    counts = step_counts(
        scores.filter(F.col("model_name") == model_name), BY_MODEL, grid
    )
    zero_row = {"model_name": model_name, "step_no": 0, "churners": 0, "actives": 0}
    return counts.unionByName(
        create_literal_df(scores.sparkSession, [zero_row], STEP_COUNTS_SCHEMA)
    )


def _build_step_ranges(
    counts: DataFrame, by: Sequence[str], grid: ThresholdGrid
) -> DataFrame:
    """Split each group's grid into step ranges with constant confusion counts.

    Each step with scores ends a range. A final range with no predicted positives follows the last.
    """
    window = Window.partitionBy(*by).orderBy("step_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    steps = counts.select(
        *by,
        "step_no",
        F.lag("step_no", default=-1).over(window).alias("previous_step"),
        F.lead("step_no").over(window).isNull().alias("is_last"),
        (F.sum("churners").over(running_window) - F.col("churners")).alias(
            "churners_below"
        ),
        (F.sum("actives").over(running_window) - F.col("actives")).alias(
            "actives_below"
        ),
        F.sum("churners").over(full_window).alias("all_churners"),
        F.sum("actives").over(full_window).alias("all_actives"),
    )
    current_range = F.struct(
        (F.col("previous_step") + 1).alias("first_step"),
        F.col("step_no").alias("last_step"),
        F.col("actives_below").alias("tn"),
        F.col("churners_below").alias("fn"),
    )
    all_negative_range = F.struct(
        (F.col("step_no") + 1).alias("first_step"),
        F.lit(grid.steps).alias("last_step"),
        F.col("all_actives").alias("tn"),
        F.col("all_churners").alias("fn"),
    )
    return (
        steps.select(
            "*",
            F.inline(
                F.array(current_range, F.when(F.col("is_last"), all_negative_range))
            ),
        )
        .filter(F.col("first_step") <= F.col("last_step"))
        .select(
            *by,
            "first_step",
            "last_step",
            "tn",
            (F.col("all_actives") - F.col("tn")).alias("fp"),
            "fn",
            (F.col("all_churners") - F.col("fn")).alias("tp"),
        )
    )


def _add_cost_and_f1(confusion_counts: DataFrame, costs: Costs) -> DataFrame:
    fp, fn, tp = F.col("fp"), F.col("fn"), F.col("tp")
    return confusion_counts.withColumns(
        {"cost": costs.of(fn, fp), "f1": f1_score(tp, fp, fn)}
    )


def sweep_thresholds(
    counts: DataFrame,
    by: Sequence[str] = BY_MODEL,
    costs: Costs = Costs(),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Compute confusion counts, cost and F1 per group at every grid step."""
    return (
        _add_cost_and_f1(_build_step_ranges(counts, by, grid), costs)
        .withColumn("step_no", F.explode(F.sequence("first_step", "last_step")))
        .select(
            *by,
            "step_no",
            grid.threshold(F.col("step_no")).alias("threshold"),
            *METRIC_COLUMNS,
        )
    )


def tune_thresholds(
    counts: DataFrame,
    by: Sequence[str] = BY_MODEL,
    costs: Costs = Costs(),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Find each group's lowest minimum-cost threshold and compare it with the default.

    Returns ``row_count``, ``churners``, ``step_no``, ``threshold``, ``tied_steps``, ``savings`` and
    ``savings_pct``, plus the ``METRIC_COLUMNS`` prefixed with ``tuned_`` and ``default_``.
    """
    step_ranges = _add_cost_and_f1(
        _build_step_ranges(counts, by, grid), costs
    ).withColumn(
        "is_cheapest", F.col("cost") == F.min("cost").over(Window.partitionBy(*by))
    )
    first_step = F.col("first_step")
    last_step = F.col("last_step")
    is_min_cost = F.col("is_cheapest")
    metrics = F.struct(first_step, *METRIC_COLUMNS)
    tuned_df = step_ranges.groupBy(*by).agg(
        F.min(F.when(is_min_cost, metrics)).alias("tuned"),
        F.min(
            F.when(F.lit(grid.default_step).between(first_step, last_step), metrics)
        ).alias("default"),
        F.sum(F.when(is_min_cost, last_step - first_step + 1))
        .cast("int")
        .alias("tied_steps"),
    )
    savings = F.col("default.cost") - F.col("tuned.cost")
    return tuned_df.select(
        *by,
        F.expr("tuned.tn + tuned.fp + tuned.fn + tuned.tp AS row_count"),
        F.expr("tuned.fn + tuned.tp AS churners"),
        F.col("tuned.first_step").alias("step_no"),
        grid.threshold(F.col("tuned.first_step")).alias("threshold"),
        "tied_steps",
        *(
            F.col(f"{policy}.{name}").alias(f"{policy}_{name}")
            for policy, name in product(("default", "tuned"), METRIC_COLUMNS)
        ),
        savings.alias("savings"),
        percentage(savings, F.col("default.cost")).alias("savings_pct"),
    )


def unpivot_policies(tuned_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Unpivot the output of ``tune_thresholds`` to one row per policy (default and tuned)."""
    policies = [
        F.struct(
            F.lit(policy).alias("policy"),
            threshold.alias("threshold"),
            *(F.col(f"{policy}_{name}").alias(name) for name in METRIC_COLUMNS),
        )
        for policy, threshold in (
            ("default", F.lit(DEFAULT_THRESHOLD)),
            ("tuned", tuned_df.threshold),
        )
    ]
    savings = F.col("default_cost") - F.col("cost")
    return (
        tuned_df.select(*by, "default_cost", F.inline(F.array(*policies)))
        .withColumn("savings", savings)
        .withColumn("savings_pct", percentage(savings, F.col("default_cost")))
        .drop("default_cost")
    )


def evaluate_policies(
    scores: DataFrame,
    by: Sequence[str],
    policies: Mapping[str, float],
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute metrics per group for each named threshold, which need not lie on a grid."""
    churned = F.col("churn") == 1
    confusion_matrices = []
    for policy, threshold in policies.items():
        is_flagged = F.col("probability") >= threshold
        confusion_matrices.append(
            F.struct(
                F.lit(policy).alias("policy"),
                F.lit(threshold).alias("threshold"),
                F.count_if(~churned & ~is_flagged).alias("tn"),
                F.count_if(~churned & is_flagged).alias("fp"),
                F.count_if(churned & ~is_flagged).alias("fn"),
                F.count_if(churned & is_flagged).alias("tp"),
            )
        )
    confusion_counts = scores.groupBy(*by).agg(
        F.array(*confusion_matrices).alias("matrices")
    )
    return _add_cost_and_f1(confusion_counts.select(*by, F.inline("matrices")), costs)


def cross_validate_thresholds(
    scores: DataFrame, costs: Costs = Costs(), grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Compute each held-out fold's cost at the threshold tuned on the model's other folds.

    Costs are additive, so the other folds' cost curve is the model's curve minus the fold's own.
    """
    by = ["model_name", "fold"]
    step_window = Window.partitionBy("model_name", "step_no")
    cost_curves = sweep_thresholds(
        step_counts(scores, by, grid), by, costs, grid
    ).withColumn("others_cost", F.sum("cost").over(step_window) - F.col("cost"))
    tuned_df = cost_curves.groupBy(*by).agg(
        F.min(F.struct("others_cost", "threshold", "fn", "fp", "cost")).alias("tuned"),
        F.min(F.when(F.col("step_no") == grid.default_step, F.col("cost"))).alias(
            "default_cost"
        ),
    )
    return tuned_df.select(
        *by,
        "tuned.threshold",
        "tuned.fn",
        "tuned.fp",
        F.col("tuned.cost").alias("tuned_cost"),
        "default_cost",
        (F.col("default_cost") - F.col("tuned.cost")).alias("savings"),
    )


def tune_per_cost_pair(
    counts: DataFrame,
    fn_costs: Sequence[int],
    fp_costs: Sequence[int],
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Run ``tune_thresholds`` per model for every combination of FN and FP unit costs."""
    scenarios = counts.withColumn(
        "fn_cost", F.explode(F.lit(list(fn_costs)))
    ).withColumn("fp_cost", F.explode(F.lit(list(fp_costs))))
    costs = Costs(F.col("fn_cost"), F.col("fp_cost"))
    return tune_thresholds(scenarios, [*BY_MODEL, "fn_cost", "fp_cost"], costs, grid)


def tune_per_unit(
    scores: DataFrame,
    unit_col: str,
    bank_thresholds: DataFrame,
    costs: Costs = Costs(),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Find each unit's minimum-cost threshold and its cost at the tuned bank-wide threshold."""
    by = ["model_name", unit_col]
    step_ranges = _add_cost_and_f1(
        _build_step_ranges(step_counts(scores, by, grid), by, grid), costs
    )
    bank_steps = bank_thresholds.select(
        "model_name", F.col("step_no").alias("bank_step")
    )
    contains_bank_step = F.col("bank_step").between(
        F.col("first_step"), F.col("last_step")
    )
    return (
        lookup_join(step_ranges, bank_steps, "model_name")
        .groupBy(*by)
        .agg(
            F.max(F.expr("tn + fp + fn + tp")).alias("row_count"),
            grid.threshold(F.min(F.struct("cost", "first_step"))["first_step"]).alias(
                "threshold"
            ),
            F.min("cost").alias("tuned_cost"),
            grid.threshold(F.max("bank_step")).alias("bank_threshold"),
            F.max(F.when(contains_bank_step, F.col("cost"))).alias("bank_cost"),
        )
    )
