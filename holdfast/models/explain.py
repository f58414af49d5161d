"""Model explainability: staged loss, feature contributions and what-if analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.features import ID_COL, LABEL_COL, MISSING_CATEGORY, Feature
from holdfast.functions.decisions import Costs, log_loss, sigmoid
from holdfast.functions.values import is_above, constant_array
from holdfast.models.ensemble import TreeEnsemble
from holdfast.operators import importance
from holdfast.operators.cells import unpivot_numeric_features
from holdfast.operators.frames import ensure_min_partitions, with_column_evaluated_once
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.retention import COMPLAINTS_COL


def compute_staged_loss(
    model: TreeEnsemble,
    labelled: DataFrame,
    threshold: float | None = None,
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute log loss and misclassification cost after each boosting iteration."""
    log_odds = F.col("log_odds")
    label = F.col(LABEL_COL)
    predicted_churn = sigmoid(log_odds) >= (
        model.threshold if threshold is None else threshold
    )
    return (
        model.staged_scores(labelled, [LABEL_COL])
        .groupBy("trees")
        .agg(
            F.avg(log_loss(log_odds, label)).alias("log_loss"),
            F.count_if((label == 1) & ~predicted_churn).alias("fn"),
            F.count_if((label == 0) & predicted_churn).alias("fp"),
        )
        .withColumn("cost", costs.of(F.col("fn"), F.col("fp")))
    )


def explain_churn_risk(
    model: TreeEnsemble, customers: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top positive feature contributions for rows with churn probability above 0.5."""
    contributions_df = model.contributions(customers, [ID_COL], above_log_odds=0.0)
    # Sorting doubles is cheap, so find the top-N cutoff first and sort only the qualifying structs.
    top_contributions = F.slice(F.sort_array("contributions", asc=False), 1, top_n)
    contributions_df = with_column_evaluated_once(
        contributions_df, "last_placed", F.array_min(top_contributions)
    )
    candidates = F.filter(
        F.arrays_zip(
            "contributions",
            constant_array(model.named_features, "string").alias("name"),
        ),
        lambda entry: entry["contributions"] >= F.col("last_placed"),
    )
    sorted_candidates = F.sort_array(
        F.transform(
            candidates,
            lambda e: F.struct(
                (-e["contributions"]).alias("pull"), e["name"].alias("name")
            ),
        )
    )
    return (
        contributions_df.select(
            ID_COL, F.posexplode(F.slice(sorted_candidates, 1, top_n))
        )
        .selectExpr(
            ID_COL,
            "pos + 1 reason_no",
            "col.name feature_name",
            "-col.pull contribution",
        )
        .filter("contribution > 0")
    )


def simulate_complaint_resolution(
    model: TreeEnsemble, customers: DataFrame, group_col: str = "customer_segment"
) -> DataFrame:
    """Compare expected churn before and after resolution for customers with open complaints."""
    is_resolved = F.col("is_resolved")
    probability = F.col("churn_probability")
    scenarios_df = (
        customers.filter(is_above(COMPLAINTS_COL, 0))
        .withColumn("is_resolved", F.explode(F.lit([False, True])))
        .withColumn(
            COMPLAINTS_COL, F.when(is_resolved, 0).otherwise(F.col(COMPLAINTS_COL))
        )
    )
    return (
        model.score(scenarios_df, [group_col, "is_resolved"])
        .groupBy(F.coalesce(group_col, F.lit(MISSING_CATEGORY)).alias(group_col))
        .agg(
            F.count_if(is_resolved).alias("row_count"),
            F.sum(F.when(~is_resolved, probability)).alias("expected_before"),
            F.sum(F.when(is_resolved, probability)).alias("expected_after"),
        )
        .withColumn(
            "reduction_pct",
            100 * (1 - F.try_divide("expected_after", "expected_before")),
        )
    )


def compute_partial_dependence(
    model: TreeEnsemble, customers: DataFrame, num_quantiles: int = 10
) -> DataFrame:
    """Compute partial dependence for each top churn driver at its quantiles (default: deciles)."""
    driver_rows = importance.select_top_drivers(
        importance.compute_gain_importance(model.nodes)
    ).collect()
    drivers = [Feature(i, row.feature_name, False) for i, row in enumerate(driver_rows)]
    long_df = unpivot_numeric_features(model.encode(customers), drivers)
    quantiles_df = exact_quantiles(
        long_df, ["feature_no"], "value", num_quantiles, range(1, num_quantiles + 1)
    )
    grid_points = sorted(
        {(drivers[row.feature_no].name, row.value) for row in quantiles_df.collect()}
    )
    grid_array = constant_array(
        [{"feature_name": name, "feature_value": value} for name, value in grid_points],
        "struct<feature_name string, feature_value double>",
    )
    return (
        model.responses(ensure_min_partitions(customers), grid_points)
        .filter("setting_no IS NOT NULL")
        .groupBy("setting_no")
        .agg(
            F.avg(sigmoid(F.col("log_odds"))).alias("mean_probability"),
            F.expr("count_if(log_odds > 0) AS high_risk"),
        )
        .withColumn("setting", grid_array[F.col("setting_no")])
        .select("setting.*", "mean_probability", "high_risk")
    )
