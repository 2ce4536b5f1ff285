"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketloom.functions import geo, times
from marketloom.functions.numbers import mean, safe_divide
from marketloom.functions.parsing import parse_sql
from marketloom.functions.segments import (
    ACTIVE,
    AT_RISK,
    LOST,
    DEFAULT_SEGMENT_RULE,
    VIP,
    SegmentRule,
)
from tests.marketplace import to_decimal


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression on each row and return the results in input order."""

    def evaluate_expression(expression, schema, rows):
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def parse_periods(*pairs):
    return [tuple(map(datetime.fromisoformat, pair)) for pair in pairs]


def test_calendar_days_use_dates_and_whole_days_use_elapsed_time(evaluate):
    rows = parse_periods(
        ("2023-01-01 23:00", "2023-01-02 01:00"), ("2023-01-01", "2023-01-03 23:59")
    )
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(times.calendar_days_between("a", "b"), schema, rows) == [1, 2]
    assert evaluate(times.whole_days_between("a", "b"), schema, rows) == [0, 2]


def test_durations_ignore_daylight_saving_time(evaluate):
    rows = parse_periods(
        ("2023-03-12 00:00", "2023-03-12 02:30"), ("2023-11-05", "2023-11-06")
    )
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(times.fractional_hours_between("a", "b"), schema, rows) == [2.5, 24]
    assert evaluate(times.hour_start("b"), schema, rows)[0] == datetime(2023, 3, 12, 2)


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+5", " 5", "5\n", "\uff15"],
        ),
        ("double", {"-1.50": -1.5, "3": 3.0}, ["1e3", "NaN", ".5", "5.", "1,5"]),
        (
            "decimal(12,2)",
            {"9999999999.9": Decimal("9999999999.90")},
            ["1.234", "12345678901"],
        ),
        (
            "timestamp_ntz",
            {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)},
            [
                "2023-02-29 00:00:00",
                "2023-01-01",
                "2023-01-01T00:00:00",
                "2023-01-01 24:00:00",
            ],
        ),
    ],
)
def test_parse_sql_accepts_only_strictly_valid_values(
    evaluate, data_type, fitting, misfits
):
    rows = [(text,) for text in (*fitting, *misfits)]
    parsed = evaluate(F.expr(parse_sql("text", data_type)), "text string", rows)
    assert parsed == [*fitting.values(), *[None] * len(misfits)]


def test_segment_rule_boundary_values(evaluate):
    expected = {
        (180, 499.99): ACTIVE,
        (181, 499.99): AT_RISK,
        (365, None): AT_RISK,
        (366, 0): LOST,
        (900, 500): VIP,
        (None, 9000): LOST,
    }
    rows = [(recency, to_decimal(monetary)) for recency, monetary in expected]
    segments = evaluate(
        DEFAULT_SEGMENT_RULE.segment(), "recency int, monetary decimal(18,2)", rows
    )
    assert segments == list(expected.values())


def test_segment_rule_rejects_non_increasing_thresholds():
    with pytest.raises(ValueError):
        SegmentRule(active_days=365, at_risk_days=365)


def test_mean_is_not_rounded_to_decimal_scale(evaluate):
    rows = [(to_decimal(value),) for value in (0, 0, 1, None)]
    assert evaluate(mean("x"), "x decimal(12,2)", rows) == [1 / 3]


def test_safe_divide_by_zero_returns_null(evaluate):
    assert evaluate(safe_divide("a", "b"), "a int, b int", [(1, 0), (1, 4)]) == [
        None,
        0.25,
    ]


def test_zip_prefixes_are_padded_but_not_truncated(evaluate):
    rows = [("123",), ("123456",), (None,)]
    assert evaluate(geo.pad_zip_prefix(F.col("zip")), "zip string", rows) == [
        "00123",
        "123456",
        None,
    ]


def test_great_circle_distances(evaluate):
    point_type = "struct<lat: double, lng: double>"
    rows = [((0.0, 0.0), end) for end in [(0.0, 0.0), (90.0, 0.0), (0.0, 180.0), None]]
    distance_expr = geo.haversine_km(F.col("a"), F.col("b"))
    *distances, null_distance = evaluate(
        distance_expr, f"a {point_type}, b {point_type}", rows
    )
    assert distances == pytest.approx([0, 10007.543, 20015.087])
    assert null_distance is None
