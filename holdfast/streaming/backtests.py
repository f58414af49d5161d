"""Streaming job for incoming backtest scores."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.decisions import Costs
from holdfast.functions.values import is_probability
from holdfast.operators.thresholds import step_counts, tune_thresholds
from holdfast.sources.live_tables import LiveTables
from holdfast.sources.schemas import HOLDOUT_SCORES_SCHEMA
from holdfast.sources.sinks import Output
from holdfast.sources.tables import Tables
from holdfast.streaming.runner import Pace, read_stream, run_batches

_PUBLISHED = (
    "row_count",
    "churners",
    "threshold",
    "tuned_cost",
    "default_cost",
    "savings",
)


def stream_threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    costs: Costs = Costs(),
) -> DataFrame:
    """Publish each model's minimum-cost threshold over all scores so far after every micro-batch.

    The only state stored is the score count per model, class and grid step.
    """
    output = Output.of(spark, output_dir, "stream_threshold_tuning")
    counts_table = LiveTables(spark, output.folder).step_counts

    def compute_current_thresholds() -> DataFrame:
        return tune_thresholds(counts_table.read(), costs=costs).select(
            "model_name", *_PUBLISHED
        )

    def update_thresholds(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(step_counts(batch_df), batch_id)
        output.json("thresholds", compute_current_thresholds())

    scores = read_stream(
        Tables(spark, data_dir), "holdout_scores", HOLDOUT_SCORES_SCHEMA, pace
    )
    valid_scores = scores.filter(is_probability("probability")).drop(
        "customer_id", "fold"
    )
    run_batches(valid_scores, update_thresholds, output, pace)
    return compute_current_thresholds()
