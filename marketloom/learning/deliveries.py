"""Predict delivery duration and late-delivery risk at purchase time.

A ridge regression, solved in a single pass, predicts log delivery days. A logistic regression on
that prediction and the promised delivery time then estimates the probability of a late delivery.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.orders import delivery_days, is_delayed, is_delivered
from marketloom.functions.times import fractional_hours_between
from marketloom.learning.training import DEFAULT_CUTOFF, is_before
from marketloom.models import entities
from marketloom.models.staging import Staging
from marketloom.operators.joins import join_skewed
from marketloom.session import checkpoint

NUM_HASHED_FEATURES = 1024
RIDGE_PENALTY = 0.01
RISK_REG_PARAM = 1e-5
DEFAULT_RISK = 0.5

# Cap predictions at about 60 years so they stay finite for any input.
MAX_LOG_DAYS = 10.0


def predict_delivery_days(staged: Staging, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Return actual and predicted days for delivered orders placed on or after ``cutoff``."""
    test_df = _with_expected_log_days(staged, cutoff).filter(~F.col("is_past"))
    return test_df.select(
        "order_id", "actual_days", F.expm1("expected").alias("predicted_days")
    )


def predict_lateness(staged: Staging, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Return ``is_delayed`` and ``risk`` for delivered orders placed on or after ``cutoff``."""
    orders = _with_expected_log_days(staged, cutoff)
    test_df = orders.filter(~F.col("is_past"))

    train_df = orders.filter("is_past").withColumn(
        "label", F.col("is_delayed").cast("double")
    )
    if train_df.isEmpty():
        return test_df.select(
            "order_id", "is_delayed", F.lit(DEFAULT_RISK).alias("risk")
        )

    features = array_to_vector(F.array("expected", "promised"))
    estimator = LogisticRegression(
        family="binomial", regParam=RISK_REG_PARAM, standardization=False, tol=1e-4
    )
    model = estimator.fit(train_df.withColumn("features", features))
    scored = model.transform(test_df.withColumn("features", features))
    return scored.select(
        "order_id", "is_delayed", vector_to_array("probability")[1].alias("risk")
    )


def _safe_log(value: Column | str) -> Column:
    """Return ``log1p(value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def _normalize_category(col_name: str) -> Column:
    return F.upper(F.trim(entities.coalesce_unknown(col_name)))


def _build_features() -> dict[str, Column]:
    """Return expressions for the features available at purchase time, keyed by name."""
    return {
        "promised": _safe_log(
            fractional_hours_between("ordered_at", "estimated_delivery_at") / 24
        ),
        "handover_allowed": _safe_log(
            fractional_hours_between("ordered_at", "deadline") / 24
        ),
        "time_of_day": F.hour("ordered_at") / 24,
        "week": F.weekofyear("ordered_at").cast("string"),
        "destination": _normalize_category("customer_state"),
        "origin": _normalize_category("seller_state"),
        "within_state": F.col("one_origin").eqNullSafe(True)
        & (
            _normalize_category("customer_state") == _normalize_category("seller_state")
        ),
        "payment": _normalize_category("payment_type"),
        "several_sellers": F.col("several_sellers").eqNullSafe(True),
        "freight": _safe_log("freight"),
        "weight": _safe_log("weight"),
    }


def _build_examples(staged: Staging) -> DataFrame:
    """Join delivered orders with their item, payment and customer attributes.

    Orders with conflicting rows or a null in any of the three timestamps are dropped.
    """
    order_cols = [
        "customer_id",
        "order_status",
        "ordered_at",
        "delivered_at",
        "estimated_delivery_at",
    ]
    orders = (
        staged.orders.groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            *(F.min(name).alias(name) for name in order_cols),
        )
        .filter((F.col("versions") == 1) & is_delivered())
        .dropna(
            subset=["order_id", "ordered_at", "delivered_at", "estimated_delivery_at"]
        )
    )
    payments = entities.deduplicate_by_key(
        staged.order_payments.select("order_id", "payment_type"), "order_id"
    )
    orders = orders.join(_aggregate_item_features(staged), "order_id", "left").join(
        payments, "order_id", "left"
    )
    return join_skewed(orders, entities.customers(staged), "customer_id", "left")


def _aggregate_item_features(staged: Staging) -> DataFrame:
    """Aggregate item features per order, using only min and max so duplicates have no effect."""
    weights = entities.deduplicate_by_key(
        staged.products.select("product_id", "weight_g"), "product_id"
    )
    items = join_skewed(
        staged.with_repeats("order_items"), weights, "product_id", "left"
    )
    items = join_skewed(items, entities.sellers(staged), "seller_id", "left")
    return items.groupBy("order_id").agg(
        (F.min("seller_id") != F.max("seller_id")).alias("several_sellers"),
        F.min("seller_state").alias("seller_state"),
        (F.min("seller_state") == F.max("seller_state")).alias("one_origin"),
        F.max("shipping_limit_date").alias("deadline"),
        F.max("freight_value").alias("freight"),
        F.max("weight_g").alias("weight"),
    )


def _with_expected_log_days(staged: Staging, cutoff: str) -> DataFrame:
    """Train on orders before ``cutoff`` and return all examples with ``expected`` log days."""
    features = _build_features()
    examples = checkpoint(
        _build_examples(staged).select(
            "order_id",
            is_before("ordered_at", cutoff).alias("is_past"),
            is_delayed().alias("is_delayed"),
            delivery_days().alias("actual_days"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    if examples.filter("is_past").isEmpty():
        return examples.withColumn("expected", F.col("promised"))

    hashed = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=list(features), outputCol="hashed"
    ).transform(examples)
    estimator = LinearRegression(
        featuresCol="hashed", regParam=RIDGE_PENALTY, solver="normal"
    )
    model = estimator.fit(
        hashed.filter("is_past").withColumn("label", _safe_log("actual_days"))
    )
    expected = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_DAYS))
    return model.transform(hashed).select(*examples.columns, expected.alias("expected"))
