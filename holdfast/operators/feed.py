"""Current predictions and risk level transitions, derived from the re-score feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.features import ID_COL
from holdfast.functions.risk import RiskBands
from holdfast.functions.values import is_probability
from holdfast.operators.frames import union_by_name
from holdfast.operators.joins import HotKeys
from holdfast.operators.quality import is_valid_prediction
from holdfast.operators.ranges import Cuts

# A candidate for a customer's current prediction. ``sequence_no`` is the event id of a re-score or
# the line number of a published row, which has no ``scored_at``.
CANDIDATE_SCHEMA = (
    "customer_id bigint, was_published boolean, scored_at timestamp, sequence_no bigint, "
    "churn_prediction int, churn_probability double"
)


def filter_valid_score_events(feed: DataFrame) -> DataFrame:
    """Keep events that have a customer id, a timestamp and a probability within [0, 1]."""
    return feed.filter(
        F.col(ID_COL).isNotNull()
        & F.col("scored_at").isNotNull()
        & is_probability("churn_probability")
    )


def published_candidates(published: DataFrame) -> DataFrame:
    return published.filter(is_valid_prediction()).selectExpr(
        ID_COL,
        "true AS was_published",
        "CAST(NULL AS TIMESTAMP) AS scored_at",
        "line_no AS sequence_no",
        "churn_prediction",
        "churn_probability",
    )


def feed_candidates(feed: DataFrame) -> DataFrame:
    return feed.filter(
        is_valid_prediction() & F.col("scored_at").isNotNull()
    ).selectExpr(
        ID_COL,
        "false AS was_published",
        "scored_at",
        "event_id AS sequence_no",
        "churn_prediction",
        "churn_probability",
    )


def current_predictions(candidates: DataFrame) -> DataFrame:
    """Return the latest candidate per customer; re-scores take precedence over published rows.

    The result keeps the candidate schema and is unaffected by duplicates or input order.
    """
    latest = F.max(
        F.struct("scored_at", "sequence_no", "churn_prediction", "churn_probability")
    )
    return (
        candidates.groupBy(ID_COL)
        .agg(F.bool_or("was_published").alias("was_published"), latest.alias("latest"))
        .select(ID_COL, "was_published", "latest.*")
    )


def count_risk_transitions(
    feed: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Count transitions and distinct customers for each (from, to) pair of risk levels."""
    sort_key = F.struct(F.unix_micros("scored_at").alias("at"), "event_id")
    events = filter_valid_score_events(feed).select(
        ID_COL, sort_key.alias("moment"), bands.level().alias("to_level")
    )
    window = Window.partitionBy(ID_COL, "period").orderBy("at", "event_id")
    # Duplicate events are adjacent in the window, so deduplicating them needs no extra shuffle.
    is_new_event = F.lag("event_id").over(window) != F.col("event_id")
    from_level_total = F.sum("transitions").over(Window.partitionBy("from_level"))
    return (
        _split_hot_keys_by_period(events)
        .select(ID_COL, "period", "moment.*", "to_level")
        .withColumn("from_level", F.when(is_new_event, F.lag("to_level").over(window)))
        .filter("from_level IS NOT NULL")
        .groupBy("from_level", "to_level")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(ID_COL).alias("customers"),
        )
        .withColumn("transition_share", F.col("transitions") / from_level_total)
    )


def _split_hot_keys_by_period(events: DataFrame) -> DataFrame:
    """Add a ``period`` column that splits each hot key's events into time ranges to reduce skew.

    Each period also gets a copy of the previous period's last event. The copy sorts first, so it
    starts the transition across the boundary without being counted as a transition itself.
    """
    hot_keys = HotKeys.of(events, ID_COL)
    if not hot_keys:
        return events.withColumn("period", F.lit(0))
    flagged = hot_keys.mark(events, ID_COL, "is_busy")
    hot, non_hot = (
        flagged.filter(condition).drop("is_busy")
        for condition in ("is_busy", "NOT is_busy")
    )
    bucketed = hot.distinct().withColumn(
        "period", Cuts.balancing(hot, "moment").below("moment")
    )
    next_period = F.lead("period").over(Window.partitionBy(ID_COL).orderBy("period"))
    boundary_events = (
        bucketed.groupBy(ID_COL, "period")
        .agg(F.max(F.struct("moment", "to_level")).alias("last"))
        .select(ID_COL, "last.*", next_period.alias("period"))
        .filter("period IS NOT NULL")
    )
    return union_by_name(
        [non_hot.withColumn("period", F.lit(0)), bucketed, boundary_events]
    )
