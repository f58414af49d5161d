import csv
import datetime
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from holdfast.functions.decisions import ThresholdGrid, log_loss
from holdfast.functions.risk import RiskBands, format_probability
from holdfast.functions.values import to_utc_date
from tests.odd_tables import NAN


def evaluate(spark, expression, values, value_type="double"):
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results in order."""
    df = spark.createDataFrame([(value,) for value in values], f"x {value_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("steps", [100, 1000])
def test_last_flagging_step_is_exact_at_and_around_every_grid_point(spark, steps):
    grid = [k * (1 / steps) for k in range(steps + 1)]
    values = [p for t in grid for p in (t, math.nextafter(t, 0), math.nextafter(t, 1))]
    values += [k / steps for k in range(steps + 1)]
    expected = [
        max(k for k, threshold in enumerate(grid) if p >= threshold) for p in values
    ]
    assert (
        evaluate(spark, ThresholdGrid(steps).last_flagging_step(F.col("x")), values)
        == expected
    )


def test_grid_must_include_default_threshold():
    with pytest.raises(ValueError, match="no point at 0.5"):
        ThresholdGrid(25)


def test_risk_level_lower_bounds_are_exclusive(spark):
    values = [7.0, 0.51, 0.5, 0.1, 0.031, -1.0, None, NAN]
    levels = [
        "High",
        "High",
        "Medium",
        "Low",
        "Minimal",
        "Minimal",
        "Minimal",
        "Minimal",
    ]
    assert evaluate(spark, RiskBands().level("x"), values) == levels
    assert evaluate(spark, RiskBands().severity("x"), values) == [
        2,
        2,
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_format_probability_rounds_exact_double_to_two_decimals(spark):
    rng = random.Random(1)
    values = [k / 20_000 for k in range(-300, 20_001)] + [
        rng.random() ** 9 for _ in range(2000)
    ]
    values += [123.456, 98_765.4321, -1.0]
    expected = [
        f"{Decimal(100 * p).quantize(Decimal('0.01'), ROUND_HALF_UP)}%" for p in values
    ]
    assert evaluate(spark, format_probability("x"), values) == expected
    assert evaluate(spark, format_probability("x"), [None, NAN, math.inf]) == [None] * 3


def test_log_loss_stays_finite_for_extreme_scores(spark):
    losses = evaluate(spark, log_loss(F.col("x"), F.lit(1)), [-1000.0, 0.0, 1000.0])
    assert losses == pytest.approx([1000.0, math.log(2), 0.0])


def test_to_utc_date_ignores_session_timezone_and_floors_before_epoch(spark):
    iso_strings = [
        "2025-03-01T23:59:59.999999Z",
        "2025-03-02T00:00:00Z",
        "1969-12-31T23:00:00Z",
    ]
    timestamps = [datetime.datetime.fromisoformat(text) for text in iso_strings]
    assert evaluate(spark, to_utc_date("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
