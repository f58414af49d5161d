"""Metrics for how well scores rank churners above active customers.

Every metric is derived from *cumulative score counts*: one row per group and distinct probability,
in descending order, with the number of ``churners`` and ``actives`` at that score and their running
totals from ``running_counts``. Tied scores are therefore never split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.decisions import Costs
from holdfast.functions.values import constant_array, ratio_or_zero
from holdfast.operators.frames import with_row_number
from holdfast.operators.joins import lookup_join
from holdfast.operators.ranges import with_running_totals, running_counts
from holdfast.operators.thresholds import BY_MODEL


def _class_counts() -> dict[str, Column]:
    return {
        "churners": F.count_if(F.col("churn") == 1),
        "actives": F.count_if(F.col("churn") == 0),
    }


def cumulative_score_counts(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    score_col: str = "probability",
    read_once: bool = False,
) -> DataFrame:
    """Compute exact cumulative score counts. ``score_col`` can be any orderable column."""
    return running_counts(
        scores, by, score_col, _class_counts(), descending=True, read_once=read_once
    )


def approx_cumulative_score_counts(
    scores: DataFrame, num_quantiles: int = 2_000
) -> DataFrame:
    """Approximate each model's cumulative score counts without sorting or shuffling the scores.

    Scores are grouped into a few thousand bins whose edges are quantiles of the model's churner
    scores, so bins are narrowest where those are densest. A score equal to an edge gets its own
    bin, which keeps large ties exact. Any other bin holds at most ``2 / num_quantiles`` of the
    churners, and only the order within the bin is lost.
    """
    quantile_levels = constant_array(
        [k / num_quantiles for k in range(num_quantiles + 1)], "double"
    )
    quantiles = F.array_distinct(
        F.percentile_approx("probability", quantile_levels, 2 * num_quantiles)
    )
    edges = (
        scores.filter(F.col("churn") == 1)
        .groupBy(*BY_MODEL)
        .agg(quantiles.alias("edges"))
    )
    edges_below = F.col("edges_below")
    score = F.col("probability")
    binned_df = lookup_join(scores, edges, *BY_MODEL).withColumn(
        "edges_below", F.lit(0)
    )
    # Unroll the binary search so it stays in codegen, which avoids copying the edges for each row.
    for stride in (
        1 << bit for bit in reversed(range((num_quantiles + 1).bit_length()))
    ):
        next_position = F.when(
            F.get("edges", edges_below + stride - 1) < score, edges_below + stride
        )
        binned_df = binned_df.withColumn(
            "edges_below", next_position.otherwise(edges_below)
        )
    is_on_edge = F.get("edges", edges_below).eqNullSafe(score)
    bin_counts = binned_df.groupBy(
        *BY_MODEL, (2 * edges_below + is_on_edge.cast("int")).alias("rung")
    ).agg(*(count.alias(name) for name, count in _class_counts().items()))
    return with_running_totals(
        bin_counts, BY_MODEL, F.desc("rung"), list(_class_counts())
    )


def _predicted_positives() -> Column:
    return F.col("churners_so_far") + F.col("actives_so_far")


def _is_highest_threshold() -> Column:
    return _predicted_positives() == F.col("churners") + F.col("actives")


def average_precision() -> Column:
    """Aggregate cumulative counts into the stepwise area under the PR curve; 0 if no churners."""
    precision = F.col("churners_so_far") / _predicted_positives()
    return ratio_or_zero(F.sum(F.col("churners") * precision), F.sum("churners"))


def roc_auc() -> Column:
    """Aggregate cumulative counts into ROC AUC, counting tied churner/active pairs as half."""
    actives_below = (
        F.col("actives_total") - F.col("actives_so_far") + F.col("actives") / 2
    )
    num_pairs = F.sum("churners").cast("double") * F.sum("actives")
    return F.try_divide(F.sum(F.col("churners") * actives_below), num_pairs)


def ranking_metrics(
    cumulative_counts: DataFrame, by: Sequence[str] = BY_MODEL, *extra_aggs: Column
) -> DataFrame:
    """Compute size, no-skill precision, average precision, ROC AUC and ``extra_aggs`` per group."""
    row_count = F.sum(F.col("churners") + F.col("actives"))
    return cumulative_counts.groupBy(*by).agg(
        row_count.alias("row_count"),
        F.sum("churners").alias("churners"),
        (F.sum("churners") / row_count).alias("no_skill"),
        average_precision().alias("average_precision"),
        roc_auc().alias("roc_auc"),
        *extra_aggs,
    )


def ranking_metrics_from_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``ranking_metrics`` directly from raw scores."""
    return ranking_metrics(cumulative_score_counts(scores, by), by)


def errors_at_threshold(threshold: float, costs: Costs = Costs()) -> list[Column]:
    """Aggregate cumulative counts into ``fn``, ``fp`` and their ``cost`` at one threshold."""
    is_flagged = F.col("probability") >= threshold
    fn = F.sum(F.when(is_flagged, 0).otherwise(F.col("churners")))
    fp = F.sum(F.when(is_flagged, F.col("actives")).otherwise(0))
    return [fn.alias("fn"), fp.alias("fp"), costs.of(fn, fp).alias("cost")]


def fold_summary(scores: DataFrame) -> DataFrame:
    """Compute each model's mean and population stddev of average precision across folds."""
    return (
        ranking_metrics_from_scores(scores, ["model_name", "fold"])
        .groupBy("model_name")
        .agg(
            F.count("*").cast("int").alias("folds"),
            F.avg("average_precision").alias("mean_pr_auc"),
            F.stddev_pop("average_precision").alias("std_pr_auc"),
        )
    )


def with_model_rank(summary: DataFrame, rank_col: str = "model_rank") -> DataFrame:
    """Rank a ``fold_summary`` by descending mean PR AUC, breaking ties by model name.

    The mean is rounded so that floating-point noise from task completion order cannot break a tie.
    """
    return with_row_number(
        summary, rank_col, -F.round("mean_pr_auc", 12), F.col("model_name")
    )


def _with_origin(cumulative_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``threshold``, ``fp`` and ``tp`` per score, plus a (0, 0) origin point per group."""
    point = F.expr(
        "struct(probability AS threshold, actives_so_far AS fp, churners_so_far AS tp)"
    )
    origin = F.expr("struct(CAST(NULL AS DOUBLE) AS threshold, 0L AS fp, 0L AS tp)")
    points = F.when(_is_highest_threshold(), F.array(origin, point)).otherwise(
        F.array(point)
    )
    return cumulative_counts.select(
        *by, F.inline(points), "churners_total", "actives_total"
    )


def roc_points(
    cumulative_counts: DataFrame,
    by: Sequence[str] = BY_MODEL,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute the ROC curve. ``drop_intermediate`` omits points midway between their neighbours."""
    if drop_intermediate:
        is_intermediate = F.expr(
            "churners <=> churners_next AND actives <=> actives_next"
        )
        cumulative_counts = cumulative_counts.filter(
            _is_highest_threshold() | ~is_intermediate
        )
    return _with_origin(cumulative_counts, by).select(
        *by,
        "threshold",
        "fp",
        "tp",
        F.try_divide("fp", "actives_total").alias("fpr"),
        F.try_divide("tp", "churners_total").alias("tpr"),
    )


def pr_points(cumulative_counts: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the precision-recall curve, which by convention ends at precision 1 and recall 0."""
    flagged_count = F.col("tp") + F.col("fp")
    return _with_origin(cumulative_counts, by).select(
        *by,
        "threshold",
        flagged_count.alias("flagged"),
        "tp",
        F.when(flagged_count == 0, 1.0)
        .otherwise(F.try_divide("tp", flagged_count))
        .alias("precision_score"),
        F.when(flagged_count == 0, 0.0)
        .otherwise(F.try_divide("tp", "churners_total"))
        .alias("recall_score"),
    )


def find_min_cost_threshold(
    cumulative_counts: DataFrame, by: Sequence[str] = BY_MODEL, costs: Costs = Costs()
) -> DataFrame:
    """Return each group's lowest cost-minimizing score as ``threshold``; null means flag no one."""
    fn = F.col("churners_total") - F.col("tp")
    fp = F.col("fp")
    candidate = F.struct(
        costs.of(fn, fp).alias("cost"),
        F.col("threshold").isNull().alias("flags_nobody"),
        "threshold",
        fn.alias("fn"),
        fp,
    )
    return (
        _with_origin(cumulative_counts, by)
        .groupBy(*by)
        .agg(F.min(candidate).alias("best"))
        .select(*by, "best.threshold", "best.fn", "best.fp", "best.cost")
    )


def gains_by_decile(
    cumulative_counts: DataFrame, by: Sequence[str] = BY_MODEL, costs: Costs = Costs()
) -> DataFrame:
    """Compute cumulative gains, lift and cost of contacting each group's top 1 to 10 risk deciles.

    A decile's threshold is the highest score at which the cumulative count covers that decile.
    """
    totals_df = cumulative_counts.withColumns(
        {
            "contacted": _predicted_positives(),
            "everyone": F.col("churners_total") + F.col("actives_total"),
        }
    )
    deciles_covered = F.expr("10 * contacted div everyone")
    prev_deciles_covered = F.expr("10 * (contacted - churners - actives) div everyone")
    churners_reached = F.col("churners_so_far")
    total_churners = F.col("churners_total")
    return (
        totals_df.filter(deciles_covered > prev_deciles_covered)
        .withColumn(
            "decile", F.explode(F.sequence(prev_deciles_covered + 1, deciles_covered))
        )
        .select(
            *by,
            F.col("decile").cast("int"),
            F.col("probability").alias("threshold"),
            "contacted",
            churners_reached.alias("reached"),
            F.try_divide(churners_reached, total_churners).alias("recall_score"),
            F.try_divide(
                churners_reached / F.col("contacted"),
                total_churners / F.col("everyone"),
            ).alias("lift"),
            costs.of(total_churners - churners_reached, F.col("actives_so_far")).alias(
                "cost"
            ),
        )
    )
