"""Entry points for running multi-step pipelines on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import money_sum
from marketloom.models.staging import Staging
from marketloom.plans.dashboard import publish_dashboard
from marketloom.plans.publish import publish_validated
from marketloom.session import checkpoint, new_work_dir
from marketloom.sources.tables import Warehouse


def validated_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the staged rows that fail a test and publish an order mart from the rest."""
    warehouse = Warehouse(spark, out_dir or new_work_dir(spark, "marts"))
    return publish_validated(Staging.open(spark, data_dir), warehouse)
