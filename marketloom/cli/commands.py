"""Subcommand handlers. The first line of each docstring is the command's help text."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.catalog import QUERIES
from marketloom.functions.segments import SegmentRule
from marketloom.functions.times import SECONDS_PER_HOUR
from marketloom.incremental.history import StatusHistory
from marketloom.incremental.orders import OrderMartTable, OrderTable
from marketloom.models.staging import Staging
from marketloom.plans.daily import run_daily
from marketloom.plans.dashboard import publish_dashboard
from marketloom.plans.export import export_tables
from marketloom.plans.header_load import load_by_header
from marketloom.plans.load import (
    inferred_schemas,
    load_report,
    load_sources,
    rejected_records,
)
from marketloom.plans.publish import publish_validated
from marketloom.plans.study import run_study
from marketloom.plans.transform import MartBuilder, control_totals
from marketloom.quality.rules import STAGING_RULES, run_rules
from marketloom.session import checkpoint
from marketloom.sources.csv_records import build_file_patterns
from marketloom.sources.inputs import InputTables
from marketloom.sources.jdbc import Database
from marketloom.sources.landing import land_csv_files
from marketloom.sources.tables import Warehouse, find_tables
from marketloom.streaming.deliveries import DeliveryReviews, StateDelayRates
from marketloom.streaming.items import CsvIngest, SellerSales
from marketloom.streaming.jobs import StreamJob, read_table_stream
from marketloom.streaming.segments import CustomerSegments
from marketloom.streaming.updates import LatestOrderState, StalledOrders, StatusWindows
from marketloom.study.model import MODEL_TABLE, save_model, score_customers
from marketloom.study.rfm import compute_study_rfm

# Maps each stream name to its job class and source tables.
STREAMS = {
    "seller_sales": (SellerSales, ["raw_order_items"]),
    "status_windows": (StatusWindows, ["order_updates"]),
    "latest_order_state": (LatestOrderState, ["order_updates"]),
    "stalled_orders": (StalledOrders, ["order_updates"]),
    "delivery_reviews": (DeliveryReviews, ["raw_orders", "raw_order_reviews"]),
    "state_delay_rates": (StateDelayRates, ["order_updates"]),
    "customer_segments": (CustomerSegments, ["raw_orders"]),
}

# Streaming jobs that also read static tables from a data directory.
STREAMS_WITH_TABLES = ("state_delay_rates", "customer_segments")


def daily(spark: SparkSession, args: Namespace) -> None:
    """Land, load and stage the CSV files and publish the marts; resume an interrupted run."""
    run_daily(
        spark,
        args.drop,
        args.out,
        rule=_rule(args),
        stop_after=args.stop_after,
        retry_delay=args.retry_delay,
        patterns=_get_file_patterns(args),
        required_tests=STAGING_RULES if args.require_tests else (),
        strict=args.strict,
        database=Database.from_environment() if args.export else None,
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy CSV files from a drop folder to raw/csv/ in the output folder."""
    _show(land_csv_files(spark, args.drop, args.out), args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the raw tables from CSV files and show the load report."""
    warehouse = Warehouse(spark, args.out)
    if args.by_header:
        _show(load_by_header(args.drop, warehouse), args)
    else:
        load_sources(args.drop, warehouse, patterns=_get_file_patterns(args))
        _show(load_report(warehouse), args)


def rejects(spark: SparkSession, args: Namespace) -> None:
    """Show the CSV records rejected by the last load."""
    _show(rejected_records(Warehouse(spark, args.data)), args)


def infer(spark: SparkSession, args: Namespace) -> None:
    """Show the column types inferred from the CSV files."""
    _show(inferred_schemas(spark, args.drop, _get_file_patterns(args)), args)


def build(spark: SparkSession, args: Namespace) -> None:
    """Publish the four marts from the raw tables, and show their control totals."""
    staged, warehouse = _open_staging_and_warehouse(spark, args)
    MartBuilder(staged, warehouse, _rule(args)).build_all()
    _show(control_totals(staged, warehouse), args)


def check(spark: SparkSession, args: Namespace) -> None:
    """Run the quality tests on the staging models; exit with 1 if any fails."""
    report = run_rules(Staging.open(spark, args.data).model_with_repeats)
    _show(report.rows, args)
    report.require_pass()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the rows that fail a quality test and publish an order mart from the rest."""
    publish_validated(*_open_staging_and_warehouse(spark, args))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard table from the marts in the output folder."""
    _show(publish_dashboard(*_open_staging_and_warehouse(spark, args)), args)


def study(spark: SparkSession, args: Namespace) -> None:
    """Write the customer study tables and show the four clusters."""
    _show(run_study(*_open_staging_and_warehouse(spark, args)), args)


def score(spark: SparkSession, args: Namespace) -> None:
    """Assign customer segments using the saved model, fitting one first if none exists."""
    staged, warehouse = _open_staging_and_warehouse(spark, args)
    customers = checkpoint(compute_study_rfm(staged))
    if args.refit or warehouse.table(MODEL_TABLE).current() is None:
        save_model(customers, warehouse)
    _show(score_customers(customers, warehouse), args)


def expired(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of old table versions that may be deleted."""
    for table in find_tables(spark, args.out):
        for path in table.expired(args.keep_hours * SECONDS_PER_HOUR):
            print(path)


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy tables to the database in MARKETLOOM_JDBC_URL, _USER and _PASSWORD."""
    export_tables(spark, args.data, Database.from_environment(), args.tables)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the queries that 'list' shows."""
    result = QUERIES[args.name](spark, args.data)
    _show(
        Warehouse(spark, args.out).write(args.name, result) if args.out else result,
        args,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of order updates into the current orders, order mart and status history."""
    staged = Staging.open(spark, args.data)
    updates = InputTables(spark, args.batch).read("order_updates")
    for table in (
        OrderTable(spark, f"{args.out}/current_orders", staged),
        OrderMartTable(spark, f"{args.out}/current_order_mart", staged),
    ):
        if not table.is_started():
            table.start()
        table.apply(updates)
    StatusHistory(spark, f"{args.out}/status_history").apply(updates)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append one source's CSV files to a table as they arrive, each exactly once."""
    _run_stream(
        CsvIngest(
            spark, args.drop, args.source, args.out, patterns=_get_file_patterns(args)
        ),
        args,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from Parquet files arriving under WATCHED/TABLE/."""
    job_factory, tables = STREAMS[args.name]
    if args.name in STREAMS_WITH_TABLES:
        job_factory = partial(job_factory, staged=Staging.open(spark, args.data))
    streams = (
        read_table_stream(spark, f"{args.watched}/{table}", table) for table in tables
    )
    _run_stream(job_factory(*streams, folder=args.out), args)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
        _show(job.read(), args)


def _open_staging_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[Staging, Warehouse]:
    return Staging.open(spark, args.data), Warehouse(spark, args.out)


def _rule(args: Namespace) -> SegmentRule:
    return SegmentRule(args.vip_monetary, args.active_days, args.at_risk_days)


def _get_file_patterns(args: Namespace) -> dict[str, str]:
    return build_file_patterns(args.files, **dict(args.source_files))


def _show(df: DataFrame, args: Namespace) -> None:
    if args.show:
        df.show(args.show, truncate=60)
