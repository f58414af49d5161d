"""Churn scoring and retention analytics for a retail bank, on Apache Spark."""

__version__ = "0.1.0"
