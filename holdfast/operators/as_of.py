"""Skew-resistant forward fill for as-of joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import quoted
from holdfast.operators.frames import unique_column_name, with_column_evaluated_once
from holdfast.operators.joins import lookup_join
from holdfast.operators.ranges import Cuts
from holdfast.workspace import checkpoint


def forward_fill(
    df: DataFrame, key_col: str, order_by: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the key's last non-null ``value`` at or before the current row.

    Applied to the union of two tables, this implements an as-of join. Rows are range-partitioned
    evenly by key hash and ``order_by``. Each range is filled independently, falling back to the
    last value carried over from preceding ranges. Rows with a null key get a null result.
    """
    # A checkpointed row ID acts as a tiebreaker, so range boundaries can split duplicate rows.
    row_id_col = unique_column_name("row_no", df)
    indexed_df = checkpoint(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    sort_key = F.struct(
        F.xxhash64(key_col).alias("hash"), order_by.alias("place"), row_id_col
    )
    entry = F.struct(
        sort_key.alias("position"), F.col(key_col).alias("key"), value.alias("value")
    )
    entries_df = indexed_df.select(
        F.struct(*map(quoted, df.columns)).alias("row"),
        F.col(key_col).alias("key"),
        sort_key.alias("position"),
        F.when(value.isNotNull(), entry).alias("entry"),
    )
    key_window = Window.partitionBy("range_no", "key").orderBy("position")
    latest_entry = F.max("entry").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    boundaries = Cuts.balancing(entries_df, "position")
    entries_df = with_column_evaluated_once(
        entries_df, "range_no", boundaries.below("position")
    )
    if boundaries.size:
        preceding_window = Window.orderBy("range_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover_df = (
            entries_df.groupBy("range_no")
            .agg(F.max("entry").alias("entry"))
            .select(
                "range_no", F.max("entry").over(preceding_window).alias("handed_on")
            )
        )
        entries_df = lookup_join(entries_df, carryover_df, "range_no")
        latest_entry = F.coalesce(latest_entry, "handed_on")
    filled_value = F.when(F.col("latest.key") == F.col("key"), F.col("latest.value"))
    return entries_df.withColumn("latest", latest_entry).select(
        "row.*", filled_value.alias(output_col)
    )
