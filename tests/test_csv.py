"""Tests for landing and loading CSV files. All data, including malformed records, is synthetic."""

from __future__ import annotations

import csv
import random
from unittest.mock import Mock

import pytest

from marketloom.operators import joins
from marketloom.plans.header_load import load_by_header
from marketloom.sources import csv_records
from marketloom.sources.csv_records import (
    parse_archived_records,
    parse_file_records,
    read_lines,
)
from marketloom.sources.schemas import SOURCE_SCHEMAS
from marketloom.sources.tables import Warehouse
from tests.comparing import get_final_plan, collect_sorted_rows
from tests.marketplace import at, render_csv, make_customer, item, order, write_files


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def drop(tmp_path):
    return lambda files: write_files(tmp_path / "drop", files)


def generate_edge_case_reviews(count):
    rng = random.Random(1)
    fragments = [
        "ab",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        '\\"',
        "\U0001f600",
        "e\u0301",
    ]

    def generate_comment():
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 40]))) or None

    return [
        (
            f"r{n}",
            "o",
            "5",
            generate_comment(),
            generate_comment(),
            None,
            generate_comment(),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_single_line_records_are_parsed_without_shuffle(spark, drop, quoting):
    text = render_csv(
        "customers", [make_customer("c", "u", city='a, "b"')], quoting=quoting
    )
    lines = read_lines(spark, drop({"customers.1.csv": "\ufeff" + text}), "*")
    records_df = parse_file_records(lines, list(SOURCE_SCHEMAS["customers"]))
    assert records_df.count() == 1
    assert "Exchange" not in get_final_plan(records_df)


@pytest.mark.parametrize("every", [7, 9999])
def test_only_lines_at_split_boundaries_are_shuffled(
    spark, configure, drop, monkeypatch, every
):
    cities = ["two\nlines" if n % every == 5 else "town" for n in range(5000)]
    text = render_csv(
        "customers", [make_customer("c", "u", city=city) for city in cities]
    )
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    lines = read_lines(spark, drop({"customers.1.csv": text}), "*")
    join_lines_spy = Mock(wraps=csv_records.join_lines)
    monkeypatch.setattr(csv_records, "join_lines", join_lines_spy)
    assert parse_file_records(lines, list(SOURCE_SCHEMAS["customers"])).count() == 5000
    assert join_lines_spy.call_args.args[0].count() < 100


@pytest.mark.parametrize(
    "split_bytes, batch_rows, broadcast_bytes",
    [(10**6, 10**4, 1), (10**6, 3, 2**20), (90, 7, 1)],
)
def test_parsing_is_independent_of_split_and_batch_size(
    spark, configure, drop, monkeypatch, split_bytes, batch_rows, broadcast_bytes
):
    rng = random.Random(split_bytes + batch_rows)
    templates = [
        "{}",
        "",
        '"',
        '{},"a',
        '{}",b',
        '{},"a",b',
        '{}","b',
        '{}"a"',
        '{}""',
        '",{},"',
    ]
    files = {
        f"{weight}.csv": [
            template.format(n)
            for n, template in enumerate(
                rng.choices(templates, [weight] + [1] * 9, k=90)
            )
        ]
        for weight in (0, 1, 2, 5, 40, 300)
    }
    rows = [
        (name, n, line)
        for name, file_lines in files.items()
        for n, line in enumerate(file_lines, 1)
    ]
    archive_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line_text string"
    )
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    lines = read_lines(
        spark,
        drop({name: "\n".join(file_lines) for name, file_lines in files.items()}),
        "*",
    )
    assert collect_sorted_rows(
        parse_file_records(lines, ["name"])
    ) == collect_sorted_rows(parse_archived_records(archive_df))


def test_load_by_header_infers_schema_from_files(spark, drop, warehouse, caplog):
    files = {
        "sellers.1.csv": "\ufeffseller_state,seller_id\r\nAA,007\r\ntorn\r\n",
        "sellers.2.csv": f'seller_id,"a.b c",since\n7,1.5,{at(0)}\n3000000000,2,\n',
        "sellers.3.csv": "twice,twice\n1,2\n",
        "my returns.1.csv": 'id,ID,blank\n1,"x\ny",\n1,x,""\n',
        "nameless.1.csv": "a,\n1,2\n",
        "unmatched.csv": "a\n1\n",
    }
    report_df = load_by_header(drop(files), warehouse)
    assert collect_sorted_rows(report_df) == [
        ("raw_my returns", "ID", "string", 2, 0, 0, 2, None),
        ("raw_my returns", "blank", "string", 2, 0, 2, 0, None),
        ("raw_my returns", "id", "int", 2, 0, 0, 1, 2.0),
        ("raw_sellers", "a.b c", "double", 3, 2, 1, 2, 3.5),
        ("raw_sellers", "seller_id", "bigint", 3, 2, 0, 2, 3000000014.0),
        ("raw_sellers", "seller_state", "string", 3, 2, 2, 1, None),
        ("raw_sellers", "since", "timestamp", 3, 2, 2, 1, None),
    ]
    assert collect_sorted_rows(spark.table("raw_sellers"))[0] == (7, None, 1.5, at(0))
    expected_rejects = [("sellers.1.csv", "torn"), ("sellers.3.csv", "1,2")]
    assert collect_sorted_rows(warehouse.read("rejected_sellers")) == expected_rejects
    assert "sellers.1.csv, sellers.2.csv, sellers.3.csv" in caplog.text
