"""Millrace: Spark jobs for change data capture, data marts, CSV ingestion, data quality and model monitoring."""

__version__ = "0.1.0"
