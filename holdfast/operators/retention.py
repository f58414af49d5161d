"""The four retention rules and the balance-at-risk summary."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.features import ID_COL, LABEL_COL, MISSING_CATEGORY
from holdfast.functions.decisions import Costs
from holdfast.functions.risk import RiskBands
from holdfast.functions.values import is_above, is_probability, nan_to_null
from holdfast.operators.customers import BALANCE_COL, max_balance
from holdfast.operators.frames import create_literal_df, union_by_name
from holdfast.operators.profiling import exact_percentile

ACTIONS = ("escalate", "deposit_offer", "reengage", "manager_call")

COMPLAINTS_COL = "unresolved_complaint_count"
BALANCE_DECLINE_COL = "balance_decline_percentage"
LOGINS_COL = "total_digital_logins"
ESCALATIONS_COL = "escalation_count"


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention rule thresholds set by management."""

    bands: RiskBands = RiskBands()
    balance_decline_pct: float = 15.0
    high_value_percentile: int = 75

    def balance_fell(self) -> Column:
        return is_above(BALANCE_DECLINE_COL, self.balance_decline_pct)


@dataclass(frozen=True)
class PortfolioThresholds:
    """Thresholds derived from the labelled customers. Each is computed lazily and cached."""

    labelled: DataFrame
    policy: RetentionPolicy = RetentionPolicy()

    @cached_property
    def means(self) -> Row:
        return self.labelled.agg(
            *(
                F.avg(nan_to_null(name)).alias(name)
                for name in (LOGINS_COL, ESCALATIONS_COL)
            )
        ).first()

    @cached_property
    def high_balance(self) -> float | None:
        return exact_percentile(
            self.labelled, BALANCE_COL, self.policy.high_value_percentile
        )

    def logs_in_rarely(self) -> Column:
        return F.col(LOGINS_COL) < _double_literal(self.means[LOGINS_COL])

    def needs_manager(self) -> Column:
        is_high_value = (
            F.col(BALANCE_COL) >= _double_literal(self.high_balance)
        ) & ~F.isnan(BALANCE_COL)
        return is_high_value & is_above(ESCALATIONS_COL, self.means[ESCALATIONS_COL])


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def get_peak_probabilities(predictions: DataFrame) -> DataFrame:
    """Return each customer's maximum ``churn_probability``, ignoring values outside [0, 1]."""
    return (
        predictions.filter(is_probability("churn_probability"))
        .groupBy(ID_COL)
        .agg(F.max("churn_probability").alias("churn_probability"))
    )


def get_open_complaints(customers: DataFrame) -> DataFrame:
    """Return customers with unresolved complaints and the maximum count for each."""
    complaints_df = customers.filter(is_above(COMPLAINTS_COL, 0))
    return complaints_df.groupBy(ID_COL).agg(
        F.max(COMPLAINTS_COL).alias(COMPLAINTS_COL)
    )


def select_complaint_escalations(
    customers: DataFrame,
    predictions: DataFrame,
    policy: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Select high-risk customers with an unresolved complaint."""
    high_risk_df = get_peak_probabilities(predictions.filter(policy.bands.is_high()))
    return high_risk_df.join(get_open_complaints(customers), ID_COL)


def select_deposit_offer_targets(
    customers: DataFrame, policy: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Select customers over the decline threshold, with their largest decline and its balance."""
    max_decline = F.max(
        F.struct(BALANCE_DECLINE_COL, nan_to_null(BALANCE_COL).alias(BALANCE_COL))
    ).alias("row")
    return (
        customers.filter(policy.balance_fell())
        .groupBy(ID_COL)
        .agg(max_decline)
        .select(ID_COL, "row.*")
    )


def select_reengagement_targets(
    customers: DataFrame, portfolio: PortfolioThresholds
) -> DataFrame:
    """Select customers with fewer logins than the portfolio average."""
    return (
        customers.filter(portfolio.logs_in_rarely())
        .groupBy(ID_COL)
        .agg(
            F.min(LOGINS_COL).alias(LOGINS_COL),
            _double_literal(portfolio.means[LOGINS_COL]).alias("baseline"),
        )
    )


def select_manager_call_targets(
    customers: DataFrame, portfolio: PortfolioThresholds
) -> DataFrame:
    """Select high-value customers with more escalations than the portfolio average."""
    return (
        customers.filter(portfolio.needs_manager())
        .groupBy(ID_COL)
        .agg(F.max(F.struct(BALANCE_COL, ESCALATIONS_COL)).alias("row"))
        .select(
            ID_COL,
            "row.*",
            _double_literal(portfolio.high_balance).alias("balance_cutoff"),
            _double_literal(portfolio.means[ESCALATIONS_COL]).alias(
                "escalation_cutoff"
            ),
        )
    )


def _compute_action_flags(
    customers: DataFrame,
    predictions: DataFrame,
    portfolio: PortfolioThresholds,
    *extra_aggs: Column
) -> DataFrame:
    """Compute each customer's peak probability, action flags and ``extra_aggs``.

    A flag is set if any of the customer's rows triggers the rule.
    """
    conditions = {
        "escalate": is_above(COMPLAINTS_COL, 0),
        "deposit_offer": portfolio.policy.balance_fell(),
        "reengage": portfolio.logs_in_rarely(),
        "manager_call": portfolio.needs_manager(),
    }
    flag_aggs = (
        F.bool_or(rule.eqNullSafe(True)).alias(name)
        for name, rule in conditions.items()
    )
    is_high_risk = portfolio.policy.bands.is_high().eqNullSafe(True)
    return (
        customers.groupBy(ID_COL)
        .agg(*flag_aggs, *extra_aggs)
        .join(get_peak_probabilities(predictions), ID_COL, "left")
        .withColumn("escalate", F.col("escalate") & is_high_risk)
    )


def build_action_plan(
    customers: DataFrame, predictions: DataFrame, portfolio: PortfolioThresholds
) -> DataFrame:
    """Return each customer's risk level and triggered retention actions."""
    return _compute_action_flags(customers, predictions, portfolio).select(
        ID_COL,
        "churn_probability",
        portfolio.policy.bands.level().alias("risk_level"),
        *ACTIONS,
        sum(F.col(action).cast("int") for action in ACTIONS).alias("action_count"),
    )


def unpivot_action_plan(plan: DataFrame) -> DataFrame:
    """Unpivot an action plan to one row per customer and triggered ``action``."""
    triggered_actions = F.array_compact(
        F.array(*(F.when(F.col(action), action) for action in ACTIONS))
    )
    return plan.select(
        F.explode(triggered_actions).alias("action"),
        ID_COL,
        "churn_probability",
        "risk_level",
    )


def backtest(
    predictions: DataFrame, portfolio: PortfolioThresholds, costs: Costs = Costs()
) -> DataFrame:
    """Evaluate the reach and cost of each rule, and their union ('any'), on labelled customers."""
    churned = F.bool_or(F.col(LABEL_COL) == 1).alias("churned")
    rule_counts = (
        _compute_action_flags(portfolio.labelled, predictions, portfolio, churned)
        .withColumn("any", F.greatest(*ACTIONS))
        .agg(
            *(
                F.struct(
                    F.count_if(rule).alias("selected"),
                    F.count_if(F.col(rule) & F.col("churned")).alias("reached"),
                    F.count_if(~F.col(rule) & F.col("churned")).alias("missed"),
                ).alias(rule)
                for rule in (*ACTIONS, "any")
            )
        )
    )
    return (
        rule_counts.unpivot([], None, "rule_name", "counts")
        .select("rule_name", "counts.*")
        .withColumn("precision_score", F.try_divide("reached", "selected"))
        .withColumn(
            "cost", costs.of(F.col("missed"), F.col("selected") - F.col("reached"))
        )
    )


def balance_at_risk(
    customers: DataFrame, predictions: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Sum balances and expected loss by segment and risk level, with subtotals and grand total."""
    group_cols = ["customer_segment", "risk_level"]
    segment = F.coalesce(F.min("customer_segment"), F.lit(MISSING_CATEGORY))
    grain = F.when(F.grouping_id() == 0, "detail").when(F.grouping_id() == 1, "segment")
    sum_cols = ["customers", "total_balance", "expected_loss"]
    totals = (
        customers.groupBy(ID_COL)
        .agg(segment.alias("customer_segment"), max_balance())
        .join(get_peak_probabilities(predictions), ID_COL, "left")
        .withColumn("risk_level", bands.level())
        .fillna(0.0, [BALANCE_COL, "churn_probability"])
        .rollup(*group_cols)
        .agg(
            grain.otherwise("total").alias("grain"),
            F.count("*").alias("customers"),
            F.sum(BALANCE_COL).alias("total_balance"),
            F.sum(F.col(BALANCE_COL) * F.col("churn_probability")).alias(
                "expected_loss"
            ),
        )
    )
    # A rollup of empty input has no grand total row, so add a zero-valued one.
    zero_total_df = create_literal_df(
        customers.sparkSession, [{"grain": "total"}], "grain string"
    )
    combined_df = (
        union_by_name([totals, zero_total_df])
        .fillna("(all)", group_cols)
        .fillna(0, sum_cols)
    )
    return combined_df.groupBy("grain", *group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
