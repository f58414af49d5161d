"""Customer outcomes after scoring: complaints, resolution times and account closures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features import ID_COL, LABEL_COL
from holdfast.functions.risk import RiskBands
from holdfast.functions.values import MICROS_PER_DAY, MICROS_PER_HOUR, to_utc_date
from holdfast.operators.as_of import forward_fill
from holdfast.operators.feed import feed_candidates, filter_valid_score_events
from holdfast.operators.frames import union_by_name
from holdfast.operators.joins import lookup_join, salted_lookup
from holdfast.operators.quantiles import exact_quantiles
from holdfast.workspace import checkpoint


def build_complaint_cases(service_events: DataFrame) -> DataFrame:
    """Return one row per customer and opened case: ``opened_at``, ``ended_at``, ``escalated``.

    A case starts at its earliest open event and ends at the first resolution at or after that.
    """
    event_type = F.col("event_type")
    event_time = F.col("occurred_at")
    valid_events = service_events.filter(
        F.col(ID_COL).isNotNull() & event_time.isNotNull()
    )
    case_events = valid_events.select(
        F.struct(ID_COL, "case_id").alias("complaint"), event_type, event_time
    )
    opened = checkpoint(
        case_events.filter(event_type.isin("complaint_opened", "complaint_escalated"))
        .groupBy("complaint")
        .agg(
            F.min(F.when(event_type == "complaint_opened", event_time)).alias(
                "opened_at"
            ),
            F.bool_or(event_type == "complaint_escalated").alias("escalated"),
        )
        .filter("opened_at IS NOT NULL")
    )
    resolved = (
        salted_lookup(
            case_events.filter(event_type == "complaint_resolved"), opened, "complaint"
        )
        .filter(event_time >= F.col("opened_at"))
        .groupBy("complaint")
        .agg(F.min(event_time).alias("ended_at"))
    )
    cases = opened.join(resolved, "complaint", "left")
    return cases.select("complaint.*", "opened_at", "ended_at", "escalated")


def with_risk_at_opening(
    cases: DataFrame, feed: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Add ``risk_level`` from the latest re-score as of ``opened_at``, or 'Unscored' if none."""

    def build_sort_key(time_col: str, is_complaint: bool, sequence_col: str) -> Column:
        fields = F.unix_micros(time_col).alias("at"), F.lit(is_complaint).alias(
            "is_complaint"
        )
        return F.struct(*fields, F.col(sequence_col).alias("no")).alias("moment")

    score_key = build_sort_key("scored_at", False, "event_id")
    case_key = build_sort_key("opened_at", True, "case_id")
    scores = filter_valid_score_events(feed).select(
        ID_COL, "churn_probability", score_key
    )
    events = union_by_name([cases.select("*", case_key), scores])
    level = F.when(F.col("latest").isNull(), "Unscored").otherwise(
        bands.level("latest")
    )
    return (
        forward_fill(
            events, ID_COL, F.col("moment"), F.col("churn_probability"), "latest"
        )
        .filter("moment.is_complaint")
        .select(*cases.columns, level.alias("risk_level"))
    )


def summarise_resolution_times(cases: DataFrame) -> DataFrame:
    """Return complaint counts and median and p90 resolution hours per UTC month and risk level."""
    group_cols = ["opened_month", "risk_level"]
    hours = (F.unix_micros("ended_at") - F.unix_micros("opened_at")) / MICROS_PER_HOUR
    month = F.trunc(to_utc_date("opened_at"), "month").alias("opened_month")
    durations = checkpoint(
        cases.select(month, "risk_level", "escalated", hours.alias("hours"))
    )
    counts = durations.groupBy(group_cols).agg(
        F.count("*").alias("complaints"),
        F.count_if("escalated").alias("escalated"),
        F.expr("count_if(hours IS NULL) AS still_open"),
    )
    deciles = exact_quantiles(durations, group_cols, "hours", parts=10, cuts=(5, 9))
    duration_stats = deciles.groupBy(group_cols).agg(
        F.min("hours").alias("median_hours"), F.max("hours").alias("p90_hours")
    )
    return counts.join(duration_stats, group_cols, "left")


def warnings_before_closure(closures: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarise each churned customer's re-scores before their earliest closure.

    An active warning starts at the first positive churn prediction after the last negative one.
    Both are found by aggregation, which avoids sorting each account's history.
    """
    churned = (
        closures.groupBy(ID_COL).agg(F.min("closed_at").alias("closed_at")).dropna()
    )
    sort_key = F.struct("scored_at", "sequence_no")
    predicts_churn = F.col("churn_prediction") == 1
    rescores = checkpoint(
        lookup_join(feed_candidates(feed), churned, ID_COL)
        .filter("scored_at < closed_at")
        .select(
            ID_COL,
            sort_key.alias("moment"),
            predicts_churn.alias("warns"),
            "churn_probability",
        )
        .distinct()
    )
    score_summary = rescores.groupBy(ID_COL).agg(
        F.count("*").alias("rescores"),
        F.max(F.struct("moment", "warns", "churn_probability")).alias("last"),
        F.bool_or("warns").alias("ever_warned"),
        F.expr("max(moment) FILTER (WHERE NOT warns) AS last_all_clear"),
    )
    active_warnings = (
        lookup_join(
            rescores.filter("warns"),
            score_summary.select(ID_COL, "last_all_clear"),
            ID_COL,
        )
        .filter("last_all_clear IS NULL OR moment > last_all_clear")
        .groupBy(ID_COL)
        .agg(F.min("moment.scored_at").alias("warned_since"))
    )
    status = (
        F.when(F.col("rescores").isNull(), "unscored")
        .when(F.col("last.warns"), "warned")
        .when(F.col("ever_warned"), "withdrawn")
        .otherwise("missed")
    )
    lead_time_micros = F.unix_micros("closed_at") - F.unix_micros("warned_since")
    return (
        churned.join(score_summary, ID_COL, "left")
        .join(active_warnings, ID_COL, "left")
        .select(
            ID_COL,
            "closed_at",
            F.coalesce("rescores", F.lit(0)).alias("rescores"),
            F.col("last.churn_probability").alias("last_probability"),
            status.alias("status"),
            "warned_since",
            (lead_time_micros / MICROS_PER_DAY).alias("lead_days"),
        )
    )


def build_landmark_cohort(
    customers: DataFrame,
    service_events: DataFrame,
    closures: DataFrame,
    months: int = 3,
) -> DataFrame:
    """Return customers active at the landmark date, with ``churn`` set if they left afterwards.

    The landmark is the end of the first ``months`` UTC months of events. ``cases_opened``,
    ``cases_still_open`` and ``offers_sent`` count only earlier events, so a consequence of churn,
    such as a win-back offer, cannot be mistaken for its cause.
    """
    start_month = service_events.agg(
        F.trunc(F.min(to_utc_date("occurred_at")), "month")
    ).first()[0]

    def is_before_landmark(time_col: str) -> Column:
        return (
            to_utc_date(time_col) < F.add_months(F.lit(start_month), months)
        ).eqNullSafe(True)

    cases = build_complaint_cases(service_events).filter(
        is_before_landmark("opened_at")
    )
    offers = service_events.filter(
        is_before_landmark("occurred_at") & (F.col("event_type") == "offer_sent")
    )
    events = union_by_name(
        [
            cases,
            offers.select(ID_COL, F.col("case_id").alias("offer")).distinct(),
            closures,
        ]
    )
    agg_exprs = {
        "cases_opened": F.count("opened_at"),
        "cases_still_open": F.count("opened_at")
        - F.count_if(is_before_landmark("ended_at")),
        "offers_sent": F.count("offer"),
        LABEL_COL: (F.count("closed_at") > 0).cast("int"),
        "early_closures": F.count_if(is_before_landmark("closed_at")),
    }
    event_counts = events.groupBy(ID_COL).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    enriched = lookup_join(customers, event_counts, ID_COL).fillna(0, list(agg_exprs))
    return enriched.filter("early_closures = 0").drop("early_closures")
