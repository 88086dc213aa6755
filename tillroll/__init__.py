"""Spark pipelines for payment data: streaming ingestion, daily ETL, quality routing, analytics."""

__version__ = "0.1.0"
