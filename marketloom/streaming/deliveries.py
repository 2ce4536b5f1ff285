"""Streaming delivery jobs: the delivery-review join and sliding-window delay rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketloom.functions.numbers import safe_divide
from marketloom.functions.orders import has_delivery_outcome, is_completed, is_delayed
from marketloom.functions.parsing import parse_time
from marketloom.functions.times import SECONDS_PER_HOUR, epoch_seconds, hours_interval
from marketloom.incremental.changes import VERSION_COLUMNS, stage_updates
from marketloom.models.entities import coalesce_unknown, deduplicate_by_key
from marketloom.models.staging import Staging, has_valid_score, get_staged_columns
from marketloom.operators.joins import join_skewed
from marketloom.session import checkpoint
from marketloom.sources.files import Folder
from marketloom.sources.tables import create_empty_df
from marketloom.streaming.jobs import StreamMergeJob, StreamJob, without_repeats

REVIEW_WINDOW_HOURS = 168
RATE_WINDOW_DAYS = 7


class DeliveryReviews(StreamJob):
    """Join deliveries to the reviews answered within a week, appending each match once.

    Either side can arrive arbitrarily late, so the join keeps state for both without a watermark.
    """

    _SCHEMA = (
        "order_id string, delivered_at timestamp_ntz, "
        "review_id string, review_score int, answered_at timestamp_ntz"
    )

    def __init__(
        self, raw_orders: DataFrame, raw_reviews: DataFrame, folder: str
    ) -> None:
        super().__init__(raw_orders.sparkSession, folder)
        self._orders = raw_orders
        self._reviews = raw_reviews
        self._matches = f"{self.folder}/matches"

    def read(self) -> DataFrame:
        """Return one row per matched delivery and review."""
        if not Folder(self.spark, self._matches).exists():
            return create_empty_df(self.spark, self._SCHEMA)
        return self.spark.read.schema(self._SCHEMA).parquet(self._matches)

    def _writer(self) -> DataStreamWriter:
        # Adding the week to the join key spreads a skewed order's state across partitions.
        def week_bucket(timestamp_col: str) -> Column:
            return F.floor(
                epoch_seconds(timestamp_col) / (REVIEW_WINDOW_HOURS * SECONDS_PER_HOUR)
            )

        deliveries = (
            self._orders.select(*get_staged_columns("orders"))
            .filter(is_completed() & F.col("order_id").isNotNull())
            .select("order_id", "delivered_at")
            .transform(without_repeats)
            .withColumn(
                "until", F.col("delivered_at") + hours_interval(REVIEW_WINDOW_HOURS)
            )
            .withColumn(
                "week",
                F.explode(
                    F.sequence(week_bucket("delivered_at"), week_bucket("until"))
                ),
            )
        )
        reviews = (
            self._reviews.filter(has_valid_score())
            .select(
                "order_id",
                "review_id",
                F.col("review_score").try_cast("int").alias("review_score"),
                parse_time("review_answer_timestamp").alias("answered_at"),
            )
            .dropna(subset=["order_id", "answered_at"])
            .transform(without_repeats)
            .withColumn("week", week_bucket("answered_at"))
        )
        matches = (
            deliveries.join(reviews, ["order_id", "week"])
            .filter(F.col("answered_at").between(F.col("delivered_at"), F.col("until")))
            .drop("week", "until")
        )
        return matches.writeStream.format("parquet").option("path", self._matches)


class StateDelayRates(StreamMergeJob):
    """Maintain delay rates per customer state over seven-day windows starting at each midnight.

    Each order is counted by its earliest delivered update. If an earlier one arrives late, the
    order's previous contribution is retracted. Customers in ``staged`` are a static table.
    """

    _COUNTED = (
        "order_id string, delivery_date date, is_delayed boolean, customer_state string"
    )
    _SCHEMA = (
        "window_start date, customer_state string, "
        "order_count bigint, delayed_orders bigint, delay_rate double"
    )

    def __init__(self, updates: DataFrame, staged: Staging, folder: str) -> None:
        super().__init__(updates.sparkSession, folder)
        key_columns = ["window_start", "customer_state"]
        self._rates = self._table("rates", key_columns, self._SCHEMA, "window_start")
        self._counted = self._table(
            "counted", ["order_id"], self._COUNTED, "delivery_date"
        )
        self._updates = updates
        self._customers = staged.with_repeats("customers").select(
            "customer_id", "state"
        )

    def read(self) -> DataFrame:
        """Return one row per window and customer state with at least one order."""
        return self._rates.read().filter(F.col("order_count") > 0)

    def _changes(self) -> DataFrame:
        outcome = F.struct(
            *VERSION_COLUMNS,
            "customer_id",
            F.col("delivered_at").cast("date").alias("delivery_date"),
            is_delayed().alias("is_delayed"),
        )
        delivered = stage_updates(self._updates).filter(has_delivery_outcome())
        earliest_updates = delivered.groupBy("order_id").agg(
            F.min(outcome).alias("first")
        )
        return earliest_updates.select("order_id", "first.*").drop(*VERSION_COLUMNS)

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        customers = self._look_up("customers", self._customers, changes, "customer_id")
        customer_states = deduplicate_by_key(customers, "customer_id")
        enriched = join_skewed(changes, customer_states, "customer_id", "left").select(
            "order_id",
            "delivery_date",
            "is_delayed",
            coalesce_unknown("state").alias("customer_state"),
        )
        # Update the rates first. They skip a replayed batch, so a retry is safe whether or not
        # the failed attempt had already updated the counted table.
        deliveries = checkpoint(enriched)
        retractions = self._counted.lookup(changes).withColumn("order_count", F.lit(-1))
        additions = deliveries.withColumn("order_count", F.lit(1))
        self._add_to_windows(additions.unionByName(retractions), batch_id)
        self._counted.merge(deliveries)

    def _add_to_windows(self, deltas: DataFrame, batch_id: int) -> None:
        window_starts = F.array(
            *(F.date_sub("delivery_date", days) for days in range(RATE_WINDOW_DAYS))
        )
        window_deltas = deltas.select(
            F.explode(window_starts).alias("window_start"),
            "customer_state",
            "order_count",
            (F.col("order_count") * F.col("is_delayed").cast("int")).alias(
                "delayed_orders"
            ),
        )
        order_count = F.sum("order_count")
        delayed_count = F.sum("delayed_orders")
        aggregations = [
            order_count.alias("order_count"),
            delayed_count.alias("delayed_orders"),
            safe_divide(delayed_count, order_count).alias("delay_rate"),
        ]
        self._rates.accumulate(window_deltas, aggregations, batch_id)
