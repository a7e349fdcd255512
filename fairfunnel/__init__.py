"""Clickstream funnels, data quality, warehousing and fairness audits on Apache Spark."""

__version__ = "0.2.0"
