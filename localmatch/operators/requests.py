"""Validation of raw search requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localmatch.functions.geo import round_half_up


@dataclass(frozen=True)
class RequestLimits:
    """Defaults and bounds of request parameters (bounds inclusive)."""

    default_radius: int = 10
    default_limit: int = 20
    default_offset: int = 0
    min_radius: int = 1
    max_radius: int = 100
    min_limit: int = 1
    max_limit: int = 100


def validate_requests(requests: DataFrame, limits: RequestLimits = RequestLimits()) -> DataFrame:
    """Apply defaults and list the failing fields of every request.

    ``errors`` names failing fields in the order lat, lng, radius, limit,
    offset; ``is_valid`` is true when it is empty. Rows are never dropped, so
    one pass splits accepted from rejected requests by filtering on
    ``is_valid``. A narrow projection: no shuffle.
    """
    radius = F.coalesce(F.col("radius"), F.lit(limits.default_radius)).cast("int")
    limit = F.coalesce(F.col("limit"), F.lit(limits.default_limit)).cast("int")
    offset = F.coalesce(F.col("offset"), F.lit(limits.default_offset)).cast("int")
    lat_ok = F.col("lat").isNotNull() & F.col("lat").between(-90.0, 90.0)
    lng_ok = F.col("lng").isNotNull() & F.col("lng").between(-180.0, 180.0)
    checks = [
        ("lat", lat_ok),
        ("lng", lng_ok),
        ("radius", radius.between(limits.min_radius, limits.max_radius)),
        ("limit", limit.between(limits.min_limit, limits.max_limit)),
        ("offset", offset >= 0),
    ]
    errors = F.array_compact(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])
    )
    extra = [c for c in requests.columns if c not in {"request_id", "lat", "lng", "category",
                                                       "radius", "limit", "offset", "user_id"}]
    return requests.select(
        "request_id",
        "lat",
        "lng",
        "category",
        radius.alias("radius"),
        limit.alias("limit"),
        offset.alias("offset"),
        "user_id",
        *extra,
    ).withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)


def valid_requests(requests: DataFrame, limits: RequestLimits = RequestLimits()) -> DataFrame:
    """Only the valid requests, with defaults applied.

    The same rules as ``validate_requests``, written as plain predicates so
    the coordinate bounds are pushed into the Parquet scan.
    """
    radius = F.coalesce(F.col("radius"), F.lit(limits.default_radius))
    limit = F.coalesce(F.col("limit"), F.lit(limits.default_limit))
    offset = F.coalesce(F.col("offset"), F.lit(limits.default_offset))
    kept = requests.filter(
        F.col("lat").isNotNull()
        & (F.col("lat") >= -90.0)
        & (F.col("lat") <= 90.0)
        & F.col("lng").isNotNull()
        & (F.col("lng") >= -180.0)
        & (F.col("lng") <= 180.0)
        & radius.between(limits.min_radius, limits.max_radius)
        & limit.between(limits.min_limit, limits.max_limit)
        & (offset >= 0)
    )
    return validate_requests(kept, limits).drop("errors", "is_valid")


def normalize_locations(requests: DataFrame) -> DataFrame:
    """Range-check coordinates; valid ones are rounded to 6 decimals, others nulled."""
    ok = (
        F.col("lat").isNotNull()
        & F.col("lat").between(-90.0, 90.0)
        & F.col("lng").isNotNull()
        & F.col("lng").between(-180.0, 180.0)
    )
    ok = F.coalesce(ok, F.lit(False))
    return requests.select(
        "request_id",
        F.when(ok, round_half_up("lat", 6)).alias("lat"),
        F.when(ok, round_half_up("lng", 6)).alias("lng"),
        ok.alias("is_valid"),
    )
