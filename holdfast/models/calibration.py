"""Calibrate predicted probabilities against observed churn rates."""

from dataclasses import dataclass
from math import ceil

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import LABEL_COL
from holdfast.functions.values import constant_array
from holdfast.operators.frames import create_literal_df, with_column_evaluated_once
from holdfast.operators.ranges import ROWS_PER_RANGE, Cuts
from holdfast.workspace import checkpoint


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing piecewise linear mapping, constant outside the range of its ``knots``.

    Each knot is a (raw, calibrated) probability pair at an endpoint of an interval with a constant
    churn rate. Fitting n rows produces at most about n ** (2/3) distinct rates.
    """

    knots: list[tuple[float, float]]

    @classmethod
    def fit(cls, scores: DataFrame) -> "Calibration":
        """Fit an isotonic regression of ``churn`` on ``probability``."""
        rates = checkpoint(
            scores.groupBy("probability").agg(
                F.avg(LABEL_COL).alias(LABEL_COL), F.count("*").alias("rows")
            )
        )
        if not (num_partitions := ceil(rates.count() / ROWS_PER_RANGE)):
            return cls([])
        isotonic = IsotonicRegression(
            featuresCol="probability", labelCol=LABEL_COL, weightCol="rows"
        )
        model = isotonic.fit(rates.repartition(num_partitions, "probability"))
        return cls(list(zip(model.boundaries.tolist(), model.predictions.tolist())))

    @classmethod
    def from_table(cls, knots: DataFrame) -> "Calibration":
        return cls(sorted(map(tuple, knots.collect())))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [{"probability": x, "calibrated_probability": y} for x, y in self.knots]
        return create_literal_df(
            spark, rows, "probability double, calibrated_probability double"
        )

    def apply(
        self, df: DataFrame, probability_col: str = "churn_probability"
    ) -> DataFrame:
        """Add ``calibrated_probability``, which is null if the calibration was fit on no data."""
        output_col = "calibrated_probability"
        boundaries = Cuts.at([x for x, _ in self.knots])
        rates = constant_array([y for _, y in self.knots], "double")
        knot_indices = F.greatest(F.col(output_col) - 1, F.lit(0)), F.least(
            F.col(output_col), F.lit(boundaries.size - 1)
        )
        (x0, x1), (y0, y1) = (
            [F.get(array, i) for i in knot_indices]
            for array in (boundaries.array, rates)
        )
        interpolated = y0 + (y1 - y0) * F.try_divide(
            F.col(probability_col) - x0, x1 - x0
        )
        indexed = with_column_evaluated_once(
            df, output_col, boundaries.below(probability_col, inclusive=True)
        )
        # Outside the knot range x0 == x1, so the interpolation is null and ``least`` returns y1.
        return indexed.withColumn(output_col, F.least(interpolated, y1))
