"""Distance and rounding expressions, all native Spark columns.

Three distances are in use, each where the ranking rules call for it:

* ``cosine_law_km``: the spherical law of cosines on R = 6371 km, which the
  content ranking uses to find and score candidates;
* ``haversine_km``: the haversine formula, by default on the mean radius
  6371.0088 km used for hybrid candidates, detail lookups and geocoding;
* ``geodesic_km``: a distance on the WGS84 ellipsoid (Lambert's formula),
  accurate to well under 0.05 % for the short ranges searched here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MEAN_EARTH_RADIUS_KM = 6371.0088

# WGS84 ellipsoid: semi-major axis (km) and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def round_half_up(x, n: int) -> Column:
    """Round to ``n`` decimals, halves away from zero for positive values.

    ``floor(x * 10^n + 0.5 + 1e-9) / 10^n``: the small bias makes values that
    print as exact halves (0.9675) round up even when their binary double
    sits just below the half.
    """
    scale = float(10**n)
    return F.floor(_c(x) * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale)


def clamp_unit(c: Column) -> Column:
    """Clamp to [-1, 1] while keeping null as null (``least`` would not)."""
    return F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)


def cosine_law_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the spherical law of cosines."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lng2)) - F.radians(_c(lng1))
    c = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl)
    return F.lit(radius_km) * F.acos(clamp_unit(c))


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = MEAN_EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the haversine formula."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(clamp_unit(a)))


def geodesic_km(lat1, lng1, lat2, lng2) -> Column:
    """Distance on the WGS84 ellipsoid by Lambert's formula.

    Works on reduced latitudes; the error against the exact geodesic is a
    few metres per thousand kilometres, far inside 0.05 % at city ranges.
    Coincident points give 0.
    """
    f = WGS84_F
    b1 = F.atan((1 - f) * F.tan(F.radians(_c(lat1))))
    b2 = F.atan((1 - f) * F.tan(F.radians(_c(lat2))))
    dl = F.radians(_c(lng2)) - F.radians(_c(lng1))
    # Central angle between the reduced-latitude points (haversine form).
    h = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dl / 2), 2)
    sigma = 2 * F.asin(F.sqrt(clamp_unit(h)))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    sin_s = F.sin(sigma)
    x = (sigma - sin_s) * F.pow(F.sin(p) * F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + sin_s) * F.pow(F.cos(p) * F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    d = F.lit(WGS84_A_KM) * (sigma - F.lit(f / 2) * (x + y))
    return F.when(sigma == 0, F.lit(0.0)).otherwise(d)


def canonical_point(lat, lng) -> tuple[Column, Column]:
    """The same point on the sphere with latitude in [-90, 90], longitude in (-180, 180].

    Distances are functions of the unit vector, so a latitude past a pole
    (a swapped coordinate, say) still denotes one point; grid cells must be
    taken from this canonical form for spatial joins to find it.
    """
    p, l = F.radians(_c(lat)), F.radians(_c(lng))
    x = F.cos(p) * F.cos(l)
    y = F.cos(p) * F.sin(l)
    z = F.sin(p)
    clat = F.degrees(F.asin(clamp_unit(z)))
    clng = F.degrees(F.atan2(y, x))
    return clat, clng


DEG_PER_RAD = 180.0 / math.pi


def register_distance_function(spark: SparkSession, name: str = "distance_km") -> None:
    """Let SQL text call ``name(lat1, lng1, lat2, lng2)``: the haversine distance in km.

    It is a SQL function of the session, so Spark inlines its formula into each query.
    """
    half = lambda a, b: f"pow(sin(radians({b} - {a}) / 2), 2)"
    h = f"{half('lat1', 'lat2')} + cos(radians(lat1)) * cos(radians(lat2)) * {half('lng1', 'lng2')}"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(lat1 DOUBLE, lng1 DOUBLE, lat2 DOUBLE, lng2 DOUBLE) "
        f"RETURNS DOUBLE RETURN if({h} IS NULL, NULL, {2 * MEAN_EARTH_RADIUS_KM}D * asin(sqrt(least(1D, {h}))))"
    )
