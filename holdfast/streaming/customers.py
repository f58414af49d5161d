"""Streaming jobs for incoming customer records."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.features import ID_COL
from holdfast.functions.risk import RiskBands
from holdfast.models.ensemble import TreeEnsemble
from holdfast.operators.drift import Coverage
from holdfast.sources.live_tables import LiveTables
from holdfast.sources.schemas import PREDICTION_COLUMNS, SCORING_CUSTOMERS_SCHEMA
from holdfast.sources.sinks import Output
from holdfast.sources.tables import Tables
from holdfast.streaming.runner import Pace, read_stream, run, run_batches


def stream_score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    threshold: float | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming customers with the saved model and append predictions with risk levels."""
    tables = Tables(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_score_customers")
    customers = read_stream(tables, "scoring_customers", SCORING_CUSTOMERS_SCHEMA, pace)
    scores = TreeEnsemble.load(spark, model_dir or data_dir).score(
        customers, [ID_COL], threshold
    )
    predictions = scores.select(
        *PREDICTION_COLUMNS, RiskBands().level().alias("risk_level")
    )
    path = output.path("predictions")
    run(predictions.writeStream.format("parquet").option("path", path), output, pace)
    return spark.read.schema(predictions.schema).parquet(path)


def stream_input_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count incoming values per feature that are missing or not covered by the training data."""
    tables = Tables(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_input_monitor")
    coverage = Coverage.of(tables.labelled)
    counts_table = LiveTables(spark, output.folder).input_counts
    customers = read_stream(tables, "scoring_customers", SCORING_CUSTOMERS_SCHEMA, pace)
    run_batches(
        customers,
        lambda batch_df, batch_id: counts_table.upsert(
            coverage.check(batch_df), batch_id
        ),
        output,
        pace,
    )
    return counts_table.read()
