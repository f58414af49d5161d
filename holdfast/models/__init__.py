"""Training, validating and applying churn models."""
