"""Streaming jobs for the rescore feed. Events may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import ID_COL
from holdfast.functions.risk import RiskBands
from holdfast.functions.values import MICROS_PER_HOUR, percentage, to_utc_date
from holdfast.operators import feed, retention
from holdfast.operators.frames import union_by_name
from holdfast.sources.live_tables import LiveTables
from holdfast.sources.schemas import PREDICTION_FEED_SCHEMA
from holdfast.sources.sinks import Output
from holdfast.sources.tables import Tables
from holdfast.streaming.runner import Pace, read_stream, run_batches
from holdfast.workspace import checkpoint

LATE_AFTER_MICROS = MICROS_PER_HOUR


def _read_scored_events(tables: Tables, pace: Pace) -> DataFrame:
    return feed.filter_valid_score_events(
        read_stream(tables, "prediction_feed", PREDICTION_FEED_SCHEMA, pace)
    )


def stream_daily_risk_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily rescore counts by risk level; late events update the day they were scored.

    Lateness is unbounded, so the event IDs used for deduplication are stored in a table
    partitioned by day rather than in executor memory. Each micro-batch reads only the partitions
    for its own events.
    """
    output = Output.of(spark, output_dir, "stream_daily_risk_counts")
    live_tables = LiveTables(spark, output.folder)
    counts_table = live_tables.daily_counts
    dedup_table = live_tables.counted_events
    delay_micros = F.unix_micros("received_at") - F.unix_micros("scored_at")
    events = _read_scored_events(Tables(spark, data_dir), pace).select(
        "event_id",
        "churn_probability",
        to_utc_date("scored_at").alias("scored_day"),
        (delay_micros > LATE_AFTER_MICROS).eqNullSafe(True).alias("is_late"),
    )
    key_cols = ["scored_day", "event_id"]

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        distinct_events = checkpoint(batch_df.distinct())
        seen_keys = dedup_table.read(
            batch_id - 1, keys=distinct_events.select(key_cols)
        )
        increments = distinct_events.join(seen_keys, key_cols, "left_anti").select(
            "scored_day",
            RiskBands().level().alias("risk_level"),
            F.lit(1).alias("event_count"),
            F.col("churn_probability").alias("probability_sum"),
            F.col("is_late").cast("int").alias("late_count"),
        )
        counts_table.upsert(increments, batch_id)
        dedup_table.upsert(distinct_events.select(key_cols), batch_id)

    run_batches(events, update_daily_counts, output, pace)
    return counts_table.read().selectExpr(
        "scored_day",
        "risk_level",
        "event_count",
        "probability_sum / event_count AS mean_probability",
        "late_count",
    )


def stream_current_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of each customer's latest score and risk level."""
    output = Output.of(spark, output_dir, "stream_current_risk")
    risk_table = LiveTables(spark, output.folder).current_risk
    events = _read_scored_events(Tables(spark, data_dir), pace).drop(
        "churn_prediction", "received_at"
    )
    run_batches(
        events.withColumn("risk_level", RiskBands().level()),
        risk_table.upsert,
        output,
        pace,
    )
    return risk_table.read()


def stream_complaint_escalations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit one alert for each day on which a customer with an open complaint scores as high risk."""
    tables = Tables(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_complaint_escalations")
    alerts_table = LiveTables(spark, output.folder).alerts
    complaints = checkpoint(retention.get_open_complaints(tables.scoring))

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Aggregate by day before the join to avoid skew from customers with many events.
        daily_scores = batch_df.groupBy(
            ID_COL, to_utc_date("scored_at").alias("alert_day")
        ).agg(
            F.min("scored_at").alias("first_scored_at"),
            F.max("churn_probability").alias("peak_probability"),
        )
        alerts_table.upsert(daily_scores.join(complaints, ID_COL), batch_id)

    high_risk_events = _read_scored_events(tables, pace).filter(RiskBands().is_high())
    run_batches(
        high_risk_events.select(ID_COL, "scored_at", "churn_probability"),
        upsert_alerts,
        output,
        pace,
    )
    return alerts_table.read()


def _compute_kpi_deltas(predictions: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate predictions into dashboard count deltas. Use ``sign=-1`` to retract them."""
    conditions = {
        "customers": F.lit(True),
        "rescored_customers": F.col("scored_at").isNotNull(),
        "pred_churners": F.col("churn_prediction") == 1,
        "pred_active": F.col("churn_prediction") == 0,
        "high_risk": RiskBands().is_high(),
    }
    return predictions.agg(
        *(
            (sign * F.count_if(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )


def _select_kpis(counts: DataFrame) -> DataFrame:
    churn_rate = percentage(F.col("pred_churners"), F.col("customers")).alias(
        "churn_rate_pred"
    )
    return counts.select(
        "customers",
        "rescored_customers",
        "pred_churners",
        "pred_active",
        churn_rate,
        "high_risk",
    )


def stream_dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish the dashboard's churn KPIs as JSON after every micro-batch.

    Each batch retracts its customers' previous predictions from the counts and adds the new ones.
    """
    tables = Tables(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_dashboard_kpis")
    live_tables = LiveTables(spark, output.folder)
    predictions_table = live_tables.current_predictions
    counts_table = live_tables.prediction_tally
    if not counts_table.exists():
        predictions_table.upsert(feed.published_candidates(tables.published), version=0)
        counts_table.upsert(_compute_kpi_deltas(predictions_table.read()), version=0)

    def update_kpis(batch_df: DataFrame, batch_id: int) -> None:
        updates = checkpoint(feed.current_predictions(batch_df))
        before_df = predictions_table.read(batch_id - 1, keys=updates.select(ID_COL))
        after_df = feed.current_predictions(before_df.unionByName(updates))
        counts_table.upsert(
            union_by_name(
                [_compute_kpi_deltas(after_df), _compute_kpi_deltas(before_df, -1)]
            ),
            batch_id,
        )
        predictions_table.upsert(updates, batch_id)
        output.json("kpis", _select_kpis(counts_table.read()))

    run_batches(
        feed.feed_candidates(_read_scored_events(tables, pace)),
        update_kpis,
        output,
        pace,
    )
    return _select_kpis(counts_table.read())
