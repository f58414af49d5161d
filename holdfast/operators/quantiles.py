"""Exact quantiles for groups of any size, without a full sort of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join, estimate_size_bytes
from holdfast.operators.ranges import with_running_totals, running_counts
from holdfast.workspace import checkpoint

# Band width on a log scale. The full range of doubles spans fewer than 200,000 bands.
BAND_WIDTH = 1 / 128


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, parts: int, cuts: Sequence[int]
) -> DataFrame:
    """Return ``by``, ``cut_no`` and ``value_col`` at rank ``ceil(cut_no * n / parts)``.

    Computed for each ``cut_no`` in ``cuts``. Ranks are 1-based over a group's n non-null values in
    ascending order. A first pass counts values in narrow bands; only the few bands that contain a
    target rank are then shuffled and ranked. The ``by`` columns must not contain nulls.
    """
    value = F.col(value_col)
    band_no = F.floor(F.signum(value) * F.log1p(F.abs(value)) / BAND_WIDTH).alias(
        "band_no"
    )
    banded_df = df.filter(value.isNotNull()).select(*by, band_no, value_col)
    band_key = F.struct(*by, "band_no").alias("band")
    rank_in_band = F.col("place")
    band_counts = banded_df.groupBy(*by, "band_no").agg(F.count("*").alias("n"))
    target_bands = checkpoint(
        with_running_totals(band_counts, by, F.asc("band_no"), ["n"])
        .withColumn("cut_no", F.explode(F.lit(list(cuts))))
        .withColumn(
            "place",
            F.expr(f"(cut_no * n_total + {parts - 1}) div {parts} - n_so_far + n"),
        )
        .filter(rank_in_band.between(1, F.col("n")))
        .groupBy(band_key)
        .agg(F.collect_list(F.struct("cut_no", "place")).alias("places"))
    )
    size_bytes = estimate_size_bytes(target_bands)
    band_flags = target_bands.select("band", F.lit(True).alias("is_wanted"))
    candidates = lookup_join(
        banded_df.select(band_key, value_col), band_flags, "band", size_bytes
    ).filter("is_wanted")
    cumulative_counts = running_counts(
        candidates, ["band"], value_col, {"n": F.count("*")}, read_once=True
    )
    return (
        lookup_join(cumulative_counts, target_bands, "band", size_bytes)
        .select("band.*", value_col, "n", "n_so_far", F.inline("places"))
        .filter("place > n_so_far - n AND place <= n_so_far")
        .select(*by, "cut_no", value_col)
    )
