"""End-to-end CLI tests, from CSV ingestion to the dashboard."""

from __future__ import annotations

import pytest

from marketloom.catalog import QUERIES
from marketloom.cli.main import main
from marketloom.sources.tables import Warehouse
from tests.marketplace import (
    render_csv,
    make_customer,
    order,
    make_payment,
    update,
    write_files,
    write_table,
)


@pytest.fixture
def run(spark, capsys):
    """Run a command, check its exit status and return its stdout."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def drop(tmp_path):
    files = {
        "shop_orders.csv": render_csv("orders", [order("o", "c"), ["torn"]]),
        "shop_customers.csv": render_csv("customers", [make_customer("c", "u")]),
        "paid.csv": render_csv("order_payments", [make_payment("o", 60)]),
    }
    return write_files(tmp_path / "drop", files)


def test_list_prints_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_pipeline_stages_run_individually(spark, run, drop, tmp_path):
    out_dir = tmp_path / "out"
    file_args = ["--files", "shop_{source}.csv"]
    assert "raw/csv/paid.csv" in run("land", drop, out_dir)
    assert "timestamp|" in run("infer", out_dir / "raw/csv", *file_args)
    assert "rejected_count" in run("load", out_dir / "raw/csv", out_dir, *file_args)
    assert "control_total" in run("build", out_dir, out_dir)
    assert "avg_monetary" in run("study", out_dir, out_dir)
    assert "centre_recency" in run("score", out_dir, out_dir)
    run("publish", out_dir, out_dir)
    assert run("expired", out_dir) == ""
    assert "mart_orders/v00000001-" in run("expired", out_dir, "--keep-hours", 0)
    assert Warehouse(spark, str(out_dir)).read("mart_orders").count() == 1


def test_failed_quality_checks_set_exit_status(run, odd_dir):
    assert "false" in run("check", odd_dir, status=1)


def test_query_writes_result_to_output_dir(spark, run, odd_dir, tmp_path):
    assert run("--show", 0, "query", "profile_tables", odd_dir, "--out", tmp_path) == ""
    assert Warehouse(spark, str(tmp_path)).read("profile_tables").count() == 25


def test_streams_process_available_data_and_print_output_table(run, drop, tmp_path):
    changes = [update(1, 1, order("the order"))]
    write_table(tmp_path / "watched/order_updates/1.parquet", "order_updates", changes)
    assert "the order" in run(
        "stream", "latest_order_state", tmp_path / "watched", tmp_path / "a"
    )
    assert "delivered" in run(
        "ingest", "orders", drop, tmp_path / "b", "--files", "*_{source}.csv"
    )
    with pytest.raises(SystemExit):
        run("stream", "customer_segments", tmp_path / "watched", tmp_path / "c")


def test_merge_initializes_missing_tables(run, folder_of, tmp_path):
    data_dir = folder_of(
        raw_orders=[order("old")], order_updates=[update(1, 1, order("new"))]
    )
    run("merge", data_dir, data_dir, tmp_path)
    written_tables = {folder.name for folder in tmp_path.iterdir()}
    assert written_tables == {"current_orders", "current_order_mart", "status_history"}
