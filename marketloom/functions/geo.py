"""Zip code prefix padding and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
ZIP_LENGTH = 5


def pad_zip_prefix(prefix: Column) -> Column:
    """Restore leading zeros dropped by a numeric export, without truncating longer prefixes."""
    return F.when(
        F.length(prefix) < ZIP_LENGTH, F.lpad(prefix, ZIP_LENGTH, "0")
    ).otherwise(prefix)


def haversine_km(start: Column, end: Column) -> Column:
    """Return the distance in km between ``(lat, lng)`` structs in degrees; null if either is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(start.lat)) * F.cos(F.radians(end.lat))
    half_chord = F.sqrt(
        haversine(end.lat - start.lat)
        + cos_lat_product * haversine(end.lng - start.lng)
    )
    central_angle = 2 * F.asin(F.least(half_chord, F.lit(1.0)))
    return F.when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_KM * central_angle)
