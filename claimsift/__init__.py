"""Billing-record quality checks, drift monitoring and anomaly triage on Apache Spark."""

__version__ = "0.1.0"
