"""Customer reports: segments, RFM scores, cohort retention and repeat purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import mean, coalesce_zero, safe_divide
from marketloom.functions.orders import is_completed, is_delivered
from marketloom.functions.times import (
    calendar_days_between,
    month_start,
    calendar_months_between,
)
from marketloom.models.marts import join_customers
from marketloom.models.staging import Staging
from marketloom.operators.distributions import rank_distinct_values, value_at_rank
from marketloom.operators.ordered import OrderedScan, rank_by_count, get_top_n_per_group
from marketloom.session import checkpoint

SAMPLE_SIZE = 500
SAMPLE_SEED = 42
SCORE_LEVELS = 5


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's customer count and mean monetary value, ranked by descending size."""
    summary = segments.groupBy("segment").agg(
        F.count("*").alias("customers"), mean("monetary").alias("avg_monetary")
    )
    return summary.withColumn("place", rank_by_count("customers", "segment"))


def compute_order_frequencies(staged: Staging) -> DataFrame:
    """Compute only the ``frequency`` column of the RFM mart, without reading payments."""
    orders, customers = map(staged.with_repeats, ("orders", "customers"))
    layout = staged.layout("orders", "customers")
    customer_orders = join_customers(orders.filter(is_completed()), customers, layout)
    return customer_orders.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("frequency")
    )


def count_one_time_buyers(customers: DataFrame) -> DataFrame:
    """Return one row with the count and share of customers whose ``frequency`` is exactly 1."""
    counts = customers.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("frequency") == 1).alias("one_time_buyers"),
    )
    return counts.withColumn(
        "one_time_rate", safe_divide("one_time_buyers", "customers")
    )


def sample_by_segment(
    segments: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a deterministic uniform sample of up to ``sample_size`` customers per segment."""
    customers = segments.select(
        "customer_unique_id", "segment", "recency", "monetary"
    ).dropna()
    hash_order = [F.xxhash64(F.lit(seed), "customer_unique_id"), "customer_unique_id"]
    return get_top_n_per_group(customers, ["segment"], hash_order, sample_size).drop(
        "place"
    )


def compute_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 per RFM metric by the share of customers ranked below them.

    A customer is above at least k fifths of all customers exactly when their value exceeds the one
    at rank ceil(k * n / 5). Using these four thresholds per metric avoids ranking every customer.
    """
    customers = checkpoint(
        rfm.dropna(subset=["customer_unique_id", "recency", "monetary"])
    )
    metrics = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = customers.withColumns(metrics).unpivot([], list(metrics), "score", "value")
    ranks = (
        F.ceil(F.col("total_ranks") * k / SCORE_LEVELS) for k in range(1, SCORE_LEVELS)
    )
    thresholds = (
        rank_distinct_values(values, ["score"])
        .groupBy("score")
        .agg(F.array(*(value_at_rank(rank) for rank in ranks)).alias("limits"))
        .agg(F.map_from_entries(F.collect_list(F.struct("score", "limits"))))
    )

    def compute_score(name: str, metric: Column) -> Column:
        exceeds_thresholds = (
            metric > F.col("limits")[name][k] for k in range(SCORE_LEVELS - 1)
        )
        return 1 + sum(flag.cast("int") for flag in exceeds_thresholds)

    scores = {name: compute_score(name, metric) for name, metric in metrics.items()}
    return (
        customers.withColumn("limits", thresholds.scalar())
        .withColumns(scores)
        .drop("limits")
    )


def get_purchases(staged: Staging) -> DataFrame:
    """Return one row per known customer and delivered order, with its earliest purchase time."""
    layout = staged.layout("orders", "customers")
    join_key = "customer_id"
    delivered_df = staged.with_repeats("orders").filter(is_delivered())
    orders = delivered_df.select(join_key, "order_id", "ordered_at").dropna()
    customers = (
        staged.with_repeats("customers").select(join_key, "customer_unique_id").dropna()
    )
    return (
        layout.join(
            layout.distinct(orders, join_key),
            layout.distinct(customers, join_key),
            join_key,
        )
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("ordered_at").alias("ordered_at"))
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts based on first purchase month."""
    # Deduplicate first, so the window processes one row per customer and month, not one per order.
    customer_months = purchases.select(
        "customer_unique_id", month_start("ordered_at").alias("month")
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    activity = checkpoint(
        customer_months.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"))
    )

    month_span = calendar_months_between("cohort_month", "last_month")
    month_spine = (
        activity.filter(F.col("month") == F.col("cohort_month"))
        .withColumn("last_month", activity.agg(F.max("month")).scalar())
        .select(
            "cohort_month",
            F.explode(F.sequence(F.lit(0), month_span)).alias("months_since"),
            F.col("active_customers").alias("cohort_size"),
        )
        .withColumn("month", F.add_months("cohort_month", "months_since"))
    )
    return (
        month_spine.join(activity, ["cohort_month", "month"], "left")
        .withColumn("active_customers", coalesce_zero("active_customers"))
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .drop("month")
    )


def compute_repeat_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Return repeat purchases with the days since the customer's previous and first purchases."""
    sort_cols = ["ordered_at", "order_id"]
    scan = OrderedScan(["customer_unique_id"], sort_cols, neighbours=sort_cols)
    repeat_purchases = scan.over_small_groups(purchases).filter(F.col("position") > 1)
    return repeat_purchases.select(
        "customer_unique_id",
        "order_id",
        F.col("position").cast("int").alias("purchase_no"),
        "ordered_at",
        "previous_order_id",
        calendar_days_between("previous_ordered_at", "ordered_at").alias("gap_days"),
        calendar_days_between("first_ordered_at", "ordered_at").alias(
            "days_since_first"
        ),
    )
