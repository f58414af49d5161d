"""Bootstrap confidence intervals for the savings from threshold tuning."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.decisions import Costs


def with_savings_interval(
    tuned_df: DataFrame,
    costs: Costs = Costs(),
    confidence: float = 0.95,
    num_resamples: int = 100_000,
    seed: int = 42,
) -> DataFrame:
    """Add bootstrap bounds ``savings_low`` and ``savings_high`` to ``tune_thresholds`` output.

    With the default and tuned thresholds fixed, each row is a churner scored between them, an
    active customer scored between them, or irrelevant to the savings. Resampling all rows
    therefore reduces to one multinomial draw over three counts, which avoids rescanning the scores.
    """
    fn_cost = costs.missed_churner
    fp_cost = costs.needless_offer
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(row_count: int, fn_saved: int, fp_saved: int) -> np.ndarray:
        outcome_counts = np.array(
            [abs(fn_saved), abs(fp_saved), row_count - abs(fn_saved) - abs(fp_saved)]
        )
        unit_savings = np.sign([fn_saved, fp_saved, 0]) * [fn_cost, fp_cost, 0]
        resampled_counts = np.random.default_rng(seed).multinomial(
            row_count, outcome_counts / row_count, size=num_resamples
        )
        return np.quantile(
            resampled_counts @ unit_savings, quantile_levels, method="inverted_cdf"
        ).astype(float)

    @F.pandas_udf("savings_low double, savings_high double")
    def compute_intervals_udf(
        row_counts: pd.Series, fn_saved: pd.Series, fp_saved: pd.Series
    ) -> pd.DataFrame:
        bounds = map(compute_interval, row_counts, fn_saved, fp_saved)
        return pd.DataFrame(bounds, columns=["savings_low", "savings_high"])

    bounds = compute_intervals_udf(
        "row_count", F.expr("default_fn - tuned_fn"), F.expr("default_fp - tuned_fp")
    )
    return tuned_df.withColumn("bounds", bounds).select(*tuned_df.columns, "bounds.*")
