"""Marketplace analytics on Spark: from CSV exports to marts, reports and models."""

__version__ = "0.1.0"
