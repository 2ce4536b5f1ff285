"""The four dashboard panels, as one table of ``panel``, ``label``, ``tally`` and ``measure``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.models.staging import Staging
from marketloom.operators.joins import union_all
from marketloom.operators.profiles import prepend_labels
from marketloom.quality.profiles import payment_type_share
from marketloom.reports.customers import count_one_time_buyers, summarize_segments
from marketloom.reports.delays import compute_delay_by_customer_state
from marketloom.sources.tables import Warehouse


def publish_dashboard(staged: Staging, warehouse: Warehouse) -> DataFrame:
    """Rebuild the ``dashboard`` table from the marts in ``warehouse`` and return it."""
    segments = summarize_segments(warehouse.read("mart_customer_segments"))
    buyers = count_one_time_buyers(warehouse.read("mart_rfm"))
    delays = compute_delay_by_customer_state(warehouse.read("mart_delivery_analysis"))
    panels = {
        "segments": segments.select("segment", "customers", "avg_monetary"),
        "payments": payment_type_share(staged).select(
            "payment_type", "payments", "share"
        ),
        "one_time_buyers": buyers.select(
            F.lit("all"), "one_time_buyers", "one_time_rate"
        ),
        "delays": delays.select("customer_state", "delayed_orders", "delay_rate"),
    }
    dashboard_df = union_all(
        prepend_labels(panel.toDF("label", "tally", "measure"), panel=name)
        for name, panel in panels.items()
    )
    return warehouse.publish("dashboard", dashboard_df)
