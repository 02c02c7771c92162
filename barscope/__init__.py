"""Indicators, anomaly detection, reports and alerts for market bars, on Apache Spark."""

__version__ = "0.1.0"
