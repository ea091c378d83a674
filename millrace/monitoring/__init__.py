"""Monitoring for drift, model performance, service levels and data quality check history."""
