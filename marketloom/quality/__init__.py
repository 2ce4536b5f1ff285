"""Declarative data quality tests for the staging models, and audits of the raw data."""
