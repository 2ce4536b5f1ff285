"""Tests that approximate and sampled results stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from marketloom.quality import queries as quality
from marketloom.reports import queries as reports
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, abs=max(3, 0.05 * exact))


def test_active_customers_are_estimated_at_every_grain(spark, data):
    sql = """
        select
            date_trunc('month', order_purchase_timestamp)::date as month,
            coalesce(customer_state, 'unknown') as state,
            count(distinct customer_unique_id)
        from raw_orders join raw_customers using (customer_id)
        where order_status = 'delivered' and month is not null and customer_unique_id is not null
        group by cube (month, state)
        having count(*) > 0
    """
    expected = {
        (month, state): approx_estimate(buyers)
        for month, state, buyers in run_sql(sql, data)[1]
    }
    rows = reports.approx_active_customers(spark, data).collect()
    assert {
        (row.purchase_month, row.customer_state): row.buyers for row in rows
    } == expected
    for grain, month, state, _ in rows:
        assert ("month" in grain, "state" in grain) == (
            month is not None,
            state is not None,
        )


def test_cardinality_is_estimated_for_every_raw_column(spark, data):
    rows = quality.approx_column_cardinality(spark, data).collect()
    assert len(rows) == 52
    subqueries = (
        f"(select [count({column}), count(distinct {column})] from {table})"
        for table, column, *_ in rows
    )
    (exact_counts,) = run_sql(f"select {', '.join(subqueries)}", data)[1]
    for row, (value_count, distinct_count) in zip(rows, exact_counts):
        assert (row.value_count, row.distinct_estimate) == (
            value_count,
            approx_estimate(distinct_count),
        )


def test_heavy_keys_use_half_percent_frequency_threshold(spark, data):
    sql = """
        select name, value, count(*)
        from (unpivot raw_order_items on seller_id, product_id)
        group by name, value
        qualify 200 * count(*) >= sum(count(*)) over (partition by name)
    """
    assert collect_sorted_rows(quality.approx_heavy_keys(spark, data)) == sorted(
        run_sql(sql, data)[1]
    )
