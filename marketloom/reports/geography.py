"""Zip prefix coordinates, and freight and delay metrics by shipping distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.geo import haversine_km, pad_zip_prefix
from marketloom.functions.numbers import mean
from marketloom.functions.orders import is_delayed
from marketloom.models import entities
from marketloom.models.staging import Staging
from marketloom.operators.distributions import quantile, rank_distinct_values
from marketloom.operators.joins import join_skewed
from marketloom.session import checkpoint

BAND_KM = 250


def compute_zip_centres(staged: Staging) -> DataFrame:
    """Compute each zip prefix's median latitude and longitude, which are robust to outliers."""
    points = staged.raw("geolocation").select(
        pad_zip_prefix(F.col("geolocation_zip_code_prefix")).alias("zip_code"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    has_valid_coords = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    points = points.filter(F.col("zip_code").isNotNull() & has_valid_coords).distinct()

    keys, axes = ["zip_code", "axis"], ["lat", "lng"]
    medians = (
        rank_distinct_values(
            points.unpivot("zip_code", axes, "axis", "value"), keys, small_groups=True
        )
        .groupBy(*keys)
        .agg(F.sum("copies").alias("point_count"), quantile(0.5).alias("median"))
    )
    return medians.groupBy("zip_code", "point_count").agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in axes
        )
    )


def compute_freight_by_distance(staged: Staging, band_km: int = BAND_KM) -> DataFrame:
    """Aggregate item counts, freight and delays by seller-to-customer distance band."""
    centres = checkpoint(compute_zip_centres(staged))

    def geocode(df: DataFrame, role: str) -> DataFrame:
        zips = df.select(
            f"{role}_id", pad_zip_prefix(F.col(f"{role}_zip")).alias("zip_code")
        )
        coords = F.struct("lat", "lng").alias(f"{role}_place")
        return join_skewed(zips, centres, "zip_code").select(f"{role}_id", coords)

    customers = geocode(entities.customers(staged), "customer")
    sellers = geocode(entities.sellers(staged), "seller")
    orders = join_skewed(
        entities.get_delivered_orders(staged), customers, "customer_id", "left"
    )
    orders = orders.select(
        "order_id", "customer_place", is_delayed().alias("is_delayed")
    )
    layout = staged.layout("order_items")
    items = layout.join(entities.items(staged, layout), orders, "order_id")
    return (
        join_skewed(items, sellers, "seller_id", "left")
        .withColumn("km", haversine_km(F.col("seller_place"), F.col("customer_place")))
        .groupBy(
            (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_km")
        )
        .agg(
            F.count("*").alias("item_count"),
            F.avg("km").alias("avg_km"),
            mean("freight_value").alias("avg_freight"),
            F.count_if("is_delayed").alias("delayed_items"),
        )
    )
