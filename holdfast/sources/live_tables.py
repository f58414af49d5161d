"""Keyed tables that streaming and merge jobs maintain in their output directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import ID_COL
from holdfast.operators import feed, thresholds
from holdfast.operators.retention import COMPLAINTS_COL
from holdfast.sources.keyed_table import (
    KeyedTable,
    partition_by_day,
    partition_by_hash,
    make_sum_merge,
)
from holdfast.sources.storage import Storage

PUBLISHED_BASE = "published_base"


@dataclass(frozen=True)
class LiveTables:
    """The tables in one output directory. Any session can ``read`` them while their job runs."""

    spark: SparkSession
    folder: str

    def merged_predictions(self) -> DataFrame:
        """Return each customer's ``latest_rescores`` row, or else their last ``published_base`` row."""
        return feed.current_predictions(
            self.published_base().union(self.latest_rescores.read())
        )

    def published_base(self) -> DataFrame:
        """Read the valid rows of the last merged published file; empty before the first merge."""
        existing_paths = filter(
            Storage(self.spark).exists, [f"{self.folder}/{PUBLISHED_BASE}"]
        )
        return self.spark.read.schema(feed.CANDIDATE_SCHEMA).parquet(*existing_paths)

    @property
    def latest_rescores(self) -> KeyedTable:
        """The latest valid rescore merged for each customer."""
        return self._table(
            "latest_rescores",
            feed.CANDIDATE_SCHEMA,
            feed.current_predictions,
            partition_by_hash(ID_COL),
        )

    @property
    def current_predictions(self) -> KeyedTable:
        """The latest valid rescore per customer, falling back to the published prediction."""
        merge = feed.current_predictions
        return self._table(
            "current_predictions",
            feed.CANDIDATE_SCHEMA,
            merge,
            partition_by_hash(ID_COL),
        )

    @property
    def prediction_tally(self) -> KeyedTable:
        """A single row of aggregate counts over ``current_predictions``."""
        schema = """customers bigint, rescored_customers bigint, pred_churners bigint,
            pred_active bigint, high_risk bigint"""
        return self._table("prediction_tally", schema, make_sum_merge())

    @property
    def current_risk(self) -> KeyedTable:
        """The latest event and its risk level for each customer."""
        schema = """customer_id bigint, event_id bigint, scored_at timestamp,
            churn_probability double, risk_level string"""
        return self._table(
            "current_risk", schema, _get_latest_events, partition_by_hash(ID_COL)
        )

    @property
    def daily_counts(self) -> KeyedTable:
        """Event totals per UTC day and risk level."""
        schema = """scored_day date, risk_level string, event_count bigint, probability_sum double,
            late_count bigint"""
        return self._table(
            "daily_counts", schema, make_sum_merge("scored_day", "risk_level")
        )

    @property
    def counted_events(self) -> KeyedTable:
        """IDs of the events included in ``daily_counts``. Duplicates share a day partition."""
        schema = "scored_day date, event_id bigint"
        return self._table(
            "counted_events", schema, DataFrame.distinct, partition_by_day("scored_day")
        )

    @property
    def alerts(self) -> KeyedTable:
        """One escalation alert per customer and UTC day."""
        schema = f"""customer_id bigint, alert_day date, first_scored_at timestamp,
            peak_probability double, {COMPLAINTS_COL} int"""
        return self._table(
            "alerts", schema, _merge_alerts, partition_by_day("alert_day")
        )

    @property
    def input_counts(self) -> KeyedTable:
        """Counts of missing and unseen input values per feature."""
        schema = "feature_name string, row_count bigint, missing_count bigint, novel_count bigint"
        return self._table("input_counts", schema, make_sum_merge("feature_name"))

    @property
    def step_counts(self) -> KeyedTable:
        """Backtest score counts for each class, per model and threshold step."""
        merge = make_sum_merge("model_name", "step_no")
        return self._table("step_counts", thresholds.STEP_COUNTS_SCHEMA, merge)

    def _table(self, name: str, *table_args) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", *table_args)


def _get_latest_events(events: DataFrame) -> DataFrame:
    latest = F.max(F.struct("scored_at", "event_id", "churn_probability", "risk_level"))
    return events.groupBy(ID_COL).agg(latest.alias("latest")).select(ID_COL, "latest.*")


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(ID_COL, "alert_day").agg(
        F.min("first_scored_at").alias("first_scored_at"),
        F.max("peak_probability").alias("peak_probability"),
        F.max(COMPLAINTS_COL).alias(COMPLAINTS_COL),
    )
