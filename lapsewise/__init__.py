"""Customer-churn analytics on Spark: from an event log to calibrated churn probabilities."""

__version__ = "0.1.0"
