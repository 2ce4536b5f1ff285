"""RFM metrics for the customer study.

These intentionally differ from the RFM mart: all payments count, recency uses elapsed rather than
calendar days, no delivery timestamp is required, and unpaid orders and unknown customers are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import mean, money_sum
from marketloom.functions.orders import is_delivered
from marketloom.functions.times import hours_interval, whole_days_between
from marketloom.models.entities import aggregate_payments
from marketloom.models.marts import join_customers
from marketloom.models.staging import Staging
from marketloom.operators.distributions import describe, compute_histograms
from marketloom.operators.layout import KeyLayout

# Histogram bins per metric.
HISTOGRAM_BINS = {"recency": 50, "frequency": 30, "monetary": 50}

# Nearly all customers order only once, so frequency is not a useful clustering feature.
FEATURES = {"recency_z": "recency", "monetary_z": "monetary"}

RFM_SOURCES = ("orders", "customers", "order_payments")


def _as_of_time() -> Column:
    """Return an aggregate expression for the reference timestamp used to compute recency."""
    return F.max(F.when(is_delivered(), F.col("ordered_at"))) + hours_interval(24)


def compute_study_rfm(staged: Staging) -> DataFrame:
    """Compute RFM metrics for each known customer with a paid, delivered order."""
    return compute_rfm_from_orders(
        staged.with_repeats("orders"), staged, staged.layout(*RFM_SOURCES)
    )


def compute_rfm_from_orders(
    orders: DataFrame, staged: Staging, layout: KeyLayout
) -> DataFrame:
    """Compute RFM as in :func:`compute_study_rfm`, using ``orders`` instead of the staged orders."""
    delivered = orders.filter(is_delivered())
    customers = staged.with_repeats("customers").filter(
        F.col("customer_unique_id").isNotNull()
    )
    payments = aggregate_payments(staged, layout).filter(F.col("paid").isNotNull())
    orders = layout.join(layout.distinct(delivered, "order_id"), payments, "order_id")
    totals = (
        layout.join(orders, layout.distinct(customers, "customer_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("ordered_at").alias("last_ordered_at"),
            F.count("*").alias("frequency"),
            money_sum("paid").alias("monetary"),
        )
    )
    recency = whole_days_between(
        "last_ordered_at", delivered.agg(_as_of_time()).scalar()
    )
    return totals.select(
        "customer_unique_id", recency.alias("recency"), "frequency", "monetary"
    )


def input_coverage(staged: Staging) -> DataFrame:
    """Summarize the purchase period and delivered orders missing a customer or payment in one row."""
    period = F.struct(
        F.count("*").alias("order_rows"),
        F.min("ordered_at").alias("first_purchase"),
        F.max("ordered_at").alias("last_purchase"),
        F.count_if(is_delivered()).alias("delivered_rows"),
        _as_of_time().alias("reference_time"),
    )
    layout = staged.layout(*RFM_SOURCES)
    delivered = staged.with_repeats("orders").filter(is_delivered())
    order_rows = join_customers(delivered, staged.with_repeats("customers"), layout)
    coverage = layout.attach(
        order_rows, "order_id", aggregate_payments(staged, layout)
    ).agg(
        F.count("*").alias("joined_rows"),
        F.count_if(F.col("customer_unique_id").isNull()).alias("missing_customer"),
        F.count_if(F.col("paid").isNull()).alias("missing_payment"),
        F.count("paid").alias("paid_rows"),
    )
    report = coverage.withColumn("period", staged.orders.agg(period).scalar())
    return report.select("period.*", *coverage.columns)


def rfm_statistics(rfm: DataFrame) -> DataFrame:
    """Compute summary statistics for each metric in a stored or checkpointed RFM table."""
    return describe(rfm, list(HISTOGRAM_BINS))


def rfm_histograms(rfm: DataFrame) -> DataFrame:
    """Compute a histogram for each metric in a stored or checkpointed RFM table."""
    return compute_histograms(rfm, HISTOGRAM_BINS).withColumnRenamed(
        "row_count", "customers"
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Standardize each metric in ``FEATURES`` by its mean and population standard deviation."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, rfm: DataFrame) -> FeatureScaler:
        """Fit on customers with non-null recency. Constant metrics get a standard deviation of 1."""

        def compute_moments(metric: str) -> Column:
            # Rounding error can give a constant metric a tiny nonzero stddev and shift its mean.
            constant = F.array(
                F.coalesce(F.min(metric).cast("double"), F.lit(0.0)), F.lit(1.0)
            )
            varying = F.array(mean(metric), F.stddev_pop(metric))
            return F.when(F.min(metric) < F.max(metric), varying).otherwise(constant)

        metrics = list(FEATURES.values())
        means, stddevs = zip(
            *rfm.dropna(subset="recency").agg(*map(compute_moments, metrics)).first()
        )
        return cls(dict(zip(metrics, means)), dict(zip(metrics, stddevs)))

    def apply(self, rfm: DataFrame) -> DataFrame:
        """Drop customers with null recency and add the standardized ``FEATURES`` columns."""
        features = {
            name: (F.col(metric).cast("double") - self.means[metric])
            / self.deviations[metric]
            for name, metric in FEATURES.items()
        }
        return rfm.dropna(subset="recency").withColumns(features)


def with_features(rfm: DataFrame) -> DataFrame:
    """Drop customers with null recency and add ``FEATURES`` with mean 0 and population stddev 1.

    Constant metrics scale to 0. ``rfm`` is read twice, so pass a stored or checkpointed table.
    """
    return FeatureScaler.fit(rfm).apply(rfm)
