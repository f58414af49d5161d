"""Display columns for predictions: risk level, alert severity, class label and percentage."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.decisions import DEPLOYED_THRESHOLD
from holdfast.functions.values import is_above, finite_or_null


@dataclass(frozen=True)
class RiskBands:
    """Exclusive lower bounds of the risk levels. Missing probabilities get the lowest level."""

    high: float = 0.5
    medium: float = 0.1
    low: float = DEPLOYED_THRESHOLD

    def is_high(self, probability_col: str = "churn_probability") -> Column:
        return is_above(probability_col, self.high)

    def level(self, probability_col: str = "churn_probability") -> Column:
        return (
            F.when(self.is_high(probability_col), "High")
            .when(is_above(probability_col, self.medium), "Medium")
            .when(is_above(probability_col, self.low), "Low")
            .otherwise("Minimal")
        )

    def severity(self, probability_col: str = "churn_probability") -> Column:
        """Return 2 for high risk, 1 for medium or low risk, and 0 for minimal risk."""
        return (
            F.when(self.is_high(probability_col), 2)
            .when(is_above(probability_col, self.low), 1)
            .otherwise(0)
        )


def prediction_label(prediction_col: str = "churn_prediction") -> Column:
    return F.when(F.col(prediction_col) == 1, "Churn").otherwise("Active")


def format_probability(probability_col: str = "churn_probability") -> Column:
    """Format as a percentage with two decimals, e.g. ``12.35%``, rounding ties away from zero.

    ``format_number`` applies half-even rounding to the exact binary value. The only doubles exactly
    halfway between two hundredths are odd multiples of 1/8, so those are rounded separately.
    """
    percent = finite_or_null(100 * F.col(probability_col) + 0.0)
    is_tie = F.abs(percent * 8) % 2 == 1
    adjusted = F.when(is_tie, F.round(percent, 2)).otherwise(percent)
    return F.concat(F.replace(F.format_number(adjusted, 2), F.lit(",")), F.lit("%"))
