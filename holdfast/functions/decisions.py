"""Decision thresholds and misclassification costs for churn predictions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.values import ratio_or_zero

# The standard classification threshold, and the one the bank uses in production.
DEFAULT_THRESHOLD = 0.5
DEPLOYED_THRESHOLD = 0.031


@dataclass(frozen=True)
class Costs:
    """Cost in rupees per false negative (missed churner) and false positive (needless offer)."""

    missed_churner: int | Column = 40_000
    needless_offer: int | Column = 500

    def of(self, fn: Column, fp: Column) -> Column:
        return fn * self.missed_churner + fp * self.needless_offer


@dataclass(frozen=True)
class ThresholdGrid:
    """The candidate thresholds ``k * (1 / steps)`` for k from 0 to ``steps``."""

    steps: int = 1000

    def __post_init__(self):
        if self.steps < 2 or self.default_step * (1 / self.steps) != DEFAULT_THRESHOLD:
            raise ValueError(
                f"A grid of {self.steps} steps has no point at {DEFAULT_THRESHOLD}."
            )

    @property
    def default_step(self) -> int:
        return round(DEFAULT_THRESHOLD * self.steps)

    def threshold(self, step: Column) -> Column:
        return step * (1 / self.steps)

    def last_flagging_step(self, probability: Column) -> Column:
        """Return the highest step whose threshold is at or below a probability in [0, 1].

        Floating-point error can put the scaled value on the wrong side of a grid point, so the
        nearest threshold is compared with the original probability.
        """
        nearest_step = F.rint(probability * self.steps).cast("int")
        return F.when(
            self.threshold(nearest_step) > probability, nearest_step - 1
        ).otherwise(nearest_step)


def apply_threshold(probability_col: str, threshold: float) -> Column:
    """Return 1 if the probability is at or above the threshold, and 0 if it is below."""
    return (F.col(probability_col) >= threshold).cast("int")


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the per-row logistic loss in a numerically stable form that avoids overflow."""
    neg_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
