"""Entry points for running quality tests, audits and profiles on the tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marketloom.models.staging import Staging
from marketloom.quality import amounts, audits, profiles, spellings
from marketloom.session import new_work_dir
from marketloom.sources.inputs import InputTables
from marketloom.sources.tables import Warehouse

log = logging.getLogger(__name__)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no matching parent for each foreign key."""
    return audits.count_orphan_keys(Staging.open(spark, data_dir))


def replayed_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows caused by replayed loads in each raw table."""
    return audits.count_duplicate_rows(Staging.open(spark, data_dir))


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose missing or out-of-sequence timestamps would distort delivery metrics."""
    return audits.find_timeline_violations(Staging.open(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of statuses, payment types, categories and locations."""
    return spellings.find_spelling_variants(Staging.open(spark, data_dir))


def csv_quoting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archived CSV files contain records that a line-based parser would corrupt."""
    return audits.audit_csv_quoting(InputTables(spark, data_dir).read("inbox_lines"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose payments do not match the billed amount."""
    return amounts.reconcile_payments(Staging.open(spark, data_dir))


def distinct_sum_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose mart totals are understated by summing only distinct amounts."""
    return amounts.compute_distinct_sum_loss(Staging.open(spark, data_dir))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile orders, customers, items and payments: shape, column types and null counts."""
    return profiles.table_profiles(Staging.open(spark, data_dir))


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per status."""
    return profiles.status_distribution(Staging.open(spark, data_dir))


def payment_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments per type and compute each type's share."""
    return profiles.payment_type_share(Staging.open(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the nine raw tables."""
    return profiles.estimate_column_cardinalities(Staging.open(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products that account for at least 0.5% of all item rows."""
    return profiles.find_hot_keys(Staging.open(spark, data_dir))
