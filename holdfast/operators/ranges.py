"""Exact running totals over groups of any size.

A window partitioned by model or feature sorts each entire group in a single task. To avoid that,
the sort column is range-partitioned into roughly equal ranges. Running totals are computed within
each range and then offset by the totals of the preceding ranges.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from holdfast.functions.values import constant_array
from holdfast.operators.frames import with_column_evaluated_once
from holdfast.workspace import checkpoint

ROWS_PER_RANGE = 200_000
MAX_CUTS = 65_535
DRAWS_PER_CUT = 8
CUT_CHARACTERS = 64


@dataclass(frozen=True)
class Cuts:
    """Literal cut points, in ascending order, that partition a column's values into ranges."""

    array: Column
    size: int

    @classmethod
    def at(cls, cut_points: Sequence[float]) -> "Cuts":
        return cls(constant_array(sorted(cut_points), "double"), len(cut_points))

    @classmethod
    def balancing(cls, rows: DataFrame, value_col: str) -> "Cuts":
        """Choose up to ``MAX_CUTS`` cut points, giving about ``ROWS_PER_RANGE`` rows per range.

        Cut points are randomly sampled, as in Spark's own sorts. They affect only which task
        processes a row, never the result, and as literals they are stable across task retries.
        Strings are truncated to a prefix, which partitions equally well and bounds the byte size.
        """
        is_string = isinstance(rows.schema[value_col].dataType, StringType)
        sample_df = (
            rows.select(
                F.substring(value_col, 1, CUT_CHARACTERS).alias(value_col)
                if is_string
                else value_col
            )
            .sample(min(1.0, DRAWS_PER_CUT / ROWS_PER_RANGE), seed=0)
            .orderBy(F.rand(seed=1))
            .limit(DRAWS_PER_CUT * MAX_CUTS)
        )
        sorted_values = F.sort_array(F.collect_list(value_col))
        cuts = F.filter(sorted_values, lambda _, i: (i + 1) % DRAWS_PER_CUT == 0)
        cuts_json, num_cuts = sample_df.agg(F.to_json(cuts), F.size(cuts)).first()
        array_type = ArrayType(rows.schema[value_col].dataType)
        return cls(F.sort_array(F.from_json(F.lit(cuts_json), array_type)), num_cuts)

    def below(self, value_col: str, inclusive: bool = False) -> Column:
        """Count the cut points below each value using binary search; nulls yield 0.

        With ``inclusive``, cut points equal to the value are also counted.
        """

        def search_step(position: Column, stride: Column) -> Column:
            cut = F.try_element_at(self.array, position + stride)
            should_advance = (
                cut <= F.col(value_col) if inclusive else cut < F.col(value_col)
            )
            return F.when(should_advance, position + stride).otherwise(position)

        strides = [1 << bit for bit in reversed(range(self.size.bit_length()))]
        return F.aggregate(constant_array(strides, "int"), F.lit(0), search_step)


def running_counts(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    counts: Mapping[str, Column],
    descending: bool = False,
    read_once: bool = False,
) -> DataFrame:
    """Return one row per group and distinct value, with running totals ordered by ``value_col``.

    ``counts`` maps names to aggregate expressions. For each name ``n``, the result has ``n`` for
    the current value, ``n_so_far`` up to and including it, ``n_total`` for the group, and
    ``n_next`` for the next value (null for the last). The ``by`` columns must not contain nulls.

    Sampling the cut points takes an extra pass. If ``rows`` is expensive to compute, set
    ``read_once`` to checkpoint the distinct values and sample those instead.
    """
    value_counts = rows.groupBy(*by, value_col).agg(
        *(count.alias(n) for n, count in counts.items())
    )
    if read_once:
        rows = value_counts = checkpoint(value_counts)
    cuts = Cuts.balancing(rows, value_col)
    order = F.desc if descending else F.asc
    if not cuts.size:
        return with_running_totals(value_counts, by, order(value_col), counts)

    ranged_df = with_column_evaluated_once(
        value_counts, "range_no", cuts.below(value_col)
    )
    range_key = [*by, "range_no"]
    first_by = F.max_by if descending else F.min_by
    range_totals = ranged_df.groupBy(*range_key).agg(
        *(F.sum(n).alias(n) for n in counts),
        *(first_by(n, value_col).alias(f"{n}_opening") for n in counts),
    )
    range_window = Window.partitionBy(*by).orderBy(order("range_no"))
    range_offsets = with_running_totals(
        range_totals, by, order("range_no"), counts
    ).select(
        *range_key,
        *((F.col(f"{n}_so_far") - F.col(n)).alias(f"{n}_before") for n in counts),
        *(
            F.lead(f"{n}_opening").over(range_window).alias(f"{n}_after")
            for n in counts
        ),
        *(f"{n}_total" for n in counts),
    )
    local_totals = with_running_totals(ranged_df, range_key, order(value_col), counts)
    return (
        local_totals.drop(*(f"{n}_total" for n in counts))
        .join(range_offsets, range_key)
        .select(
            *by,
            value_col,
            *counts,
            *(
                (F.col(f"{n}_before") + F.col(f"{n}_so_far")).alias(f"{n}_so_far")
                for n in counts
            ),
            *(f"{n}_total" for n in counts),
            *(F.coalesce(f"{n}_next", f"{n}_after").alias(f"{n}_next") for n in counts),
        )
    )


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order: Column, count_cols: Collection[str]
) -> DataFrame:
    """Add the same running totals as ``running_counts``, for groups known to fit in one task."""
    window = Window.partitionBy(*by).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *(F.sum(n).over(running_window).alias(f"{n}_so_far") for n in count_cols),
        *(F.sum(n).over(full_window).alias(f"{n}_total") for n in count_cols),
        *(F.lead(n).over(window).alias(f"{n}_next") for n in count_cols),
    )
