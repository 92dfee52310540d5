"""Radius joins between request points and provider points.

Spark has no spatial join, and an inequality join on distance becomes a
nested loop. Instead every provider is keyed by the grid cell holding it, at
a few cell sizes, and every request by the distinct cells its search cap
covers, at the one cell size that suits its radius. An equi-join on
``(level, lat_cell, lng_cell)`` then yields each candidate pair exactly once
and the exact distance filter runs on those candidates only.

* Cells are 0.05, 0.2 and 0.8 degrees; a request uses the smallest cell at
  least half its angular radius, so it covers about 5 x 5 cells at most
  (more near the poles), whatever the radius.
* Longitude wraps with ``pmod``, so caps across the date line find their
  providers on the other side.
* Rows of cells beyond 75 degrees of latitude are keyed on the row alone,
  so a cap around a pole covers a handful of keys, not thousands.
* Points are keyed from their canonical position on the sphere, so even a
  latitude past 90 (a swapped coordinate) lands in the right cell.

The join's output (every candidate pair) is far larger than its inputs, so
its parallelism is set explicitly from the cluster, not left to adaptive
coalescing, which would size it by the small inputs:

* when the caller says that the requests are few, they are broadcast and the
  providers stay where they are;
* when the provider side holds at most ``broadcast_max_rows`` cell rows (a
  counted, checked bound) it is broadcast and the request cells are spread
  round-robin over ``partitions`` tasks;
* otherwise both sides are hash-partitioned on the cell key plus a salt:
  every provider falls in one of ``salt`` sub-keys of its cell and the
  request cells are repeated for each, so a dense city's cell is split over
  ``salt`` tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localmatch.functions.geo import (
    EARTH_RADIUS_KM,
    MEAN_EARTH_RADIUS_KM,
    canonical_point,
    clamp_unit,
    cosine_law_km,
    geodesic_km,
    haversine_km,
)

CELL_SIZES_DEG = (0.05, 0.2, 0.8)
POLAR_LAT_DEG = 75.0


def _level_expr(radius_deg: Column) -> Column:
    """Index of the smallest cell size at least half the angular radius."""
    expr = F.lit(len(CELL_SIZES_DEG) - 1)
    for i in reversed(range(len(CELL_SIZES_DEG) - 1)):
        expr = F.when(radius_deg / 2 <= CELL_SIZES_DEG[i], F.lit(i)).otherwise(expr)
    return expr


def _by_level(level: Column, values: list[float]) -> Column:
    expr = F.lit(values[-1])
    for i in reversed(range(len(values) - 1)):
        expr = F.when(level == i, F.lit(values[i])).otherwise(expr)
    return expr


def _row_is_polar(row: Column, size: Column) -> Column:
    south_edge = row * size - 90.0
    north_edge = (row + 1) * size - 90.0
    return (south_edge >= POLAR_LAT_DEG) | (north_edge <= -POLAR_LAT_DEG)


def _n_rows(size: Column) -> Column:
    return F.ceil(F.lit(180.0) / size).cast("int")


def _n_cols(size: Column) -> Column:
    return F.ceil(F.lit(360.0) / size).cast("int")


def provider_cells(providers: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """One row per provider and cell size, keyed by the provider's cell."""
    clat, clng = canonical_point(lat, lng)
    levels = F.explode(F.array(*[F.lit(i) for i in range(len(CELL_SIZES_DEG))]))
    df = providers.withColumn("_clat", clat).withColumn("_clng", clng).withColumn("_level", levels)
    size = _by_level(F.col("_level"), list(CELL_SIZES_DEG))
    row = F.least(F.floor((F.col("_clat") + 90.0) / size).cast("int"), _n_rows(size) - 1)
    col = F.pmod(F.floor((F.col("_clng") + 180.0) / size).cast("int"), _n_cols(size))
    return (
        df.withColumn("_row", row)
        .withColumn("_col", F.when(_row_is_polar(F.col("_row"), size), F.lit(-1)).otherwise(col))
        .drop("_clat", "_clng")
    )


def request_cells(
    requests: DataFrame,
    radius_km: Column,
    lat: str = "lat",
    lng: str = "lng",
    earth_radius_km: float = EARTH_RADIUS_KM,
    pad: float = 1e-6,
) -> DataFrame:
    """One row per request and distinct cell its search cap may touch.

    The cap of angular radius ``a`` spans latitudes ``lat +- a`` and
    longitudes ``lng +- asin(sin a / cos lat)``; when it reaches a pole the
    whole ring of longitudes is in range. ``pad`` widens the cap relatively
    so that rounding never loses a pair exactly on the boundary.
    """
    a_rad = radius_km / F.lit(earth_radius_km) * F.lit(1.0 + pad) + F.lit(1e-12)
    a_deg = F.degrees(a_rad)
    level = _level_expr(a_deg)
    size = _by_level(level, list(CELL_SIZES_DEG))
    p = F.radians(F.col(lat))
    lat_lo = F.greatest(F.col(lat) - a_deg, F.lit(-90.0))
    lat_hi = F.least(F.col(lat) + a_deg, F.lit(90.0))
    n_rows = _n_rows(size)
    n_cols = _n_cols(size)
    row_lo = F.least(F.floor((lat_lo + 90.0) / size).cast("int"), n_rows - 1)
    row_hi = F.least(F.floor((lat_hi + 90.0) / size).cast("int"), n_rows - 1)
    ratio = F.sin(a_rad) / F.cos(p)
    whole_ring = (ratio >= 1.0) | (F.abs(F.col(lat)) + a_deg >= 90.0)
    dlng = F.degrees(F.asin(F.least(ratio, F.lit(1.0))))
    col_lo = F.floor((F.col(lng) - dlng + 180.0) / size).cast("int")
    col_hi = F.floor((F.col(lng) + dlng + 180.0) / size).cast("int")
    ring = F.when(
        whole_ring | (col_hi - col_lo + 1 >= n_cols), F.sequence(F.lit(0), n_cols - 1)
    ).otherwise(
        F.array_distinct(F.transform(F.sequence(col_lo, col_hi), lambda c: F.pmod(c, n_cols)))
    )
    cells = F.flatten(
        F.transform(
            F.sequence(row_lo, row_hi),
            lambda r: F.when(
                _row_is_polar(r, size), F.array(F.struct(r.alias("r"), F.lit(-1).alias("c")))
            ).otherwise(F.transform(ring, lambda c: F.struct(r.alias("r"), c.alias("c")))),
        )
    )
    return (
        requests.withColumn("_level", level)
        .withColumn("_cell", F.explode(cells))
        .withColumn("_row", F.col("_cell.r"))
        .withColumn("_col", F.col("_cell.c"))
        .drop("_cell")
    )


_KEY = ["_level", "_row", "_col"]


_TRIG_R = ("_r_sin", "_r_cos", "_r_lat", "_r_lng")
_TRIG_P = ("_p_sin", "_p_cos", "_p_lat", "_p_lng")


def _with_trig(df: DataFrame, lat: str, lng: str, names: tuple[str, ...]) -> DataFrame:
    """Per-point latitude and longitude in radians and the latitude's sin and cos.

    Computed once per point, so each candidate pair costs one or two trig
    calls instead of five.
    """
    p = F.radians(F.col(lat))
    return (
        df.withColumn(names[0], F.sin(p))
        .withColumn(names[1], F.cos(p))
        .withColumn(names[2], p)
        .withColumn(names[3], F.radians(F.col(lng)))
    )


def _pair_distance(method: str) -> Column:
    """The same distance as the column functions, from both sides' precomputed terms."""
    rs, rc, rp, rl = (F.col(c) for c in _TRIG_R)
    ps, pc, pp, pl = (F.col(c) for c in _TRIG_P)
    if method == "cosine":
        c = rs * ps + rc * pc * F.cos(pl - rl)
        return F.lit(EARTH_RADIUS_KM) * F.acos(clamp_unit(c))
    a = F.pow(F.sin((pp - rp) / 2), 2) + rc * pc * F.pow(F.sin((pl - rl) / 2), 2)
    return F.lit(2.0 * MEAN_EARTH_RADIUS_KM) * F.asin(F.sqrt(clamp_unit(a)))


def _distance(method: str, lat1, lng1, lat2, lng2) -> tuple[Column, float, float]:
    """(distance, sphere radius used for the cover, relative pad of the cover)."""
    if method == "cosine":
        return cosine_law_km(lat1, lng1, lat2, lng2), EARTH_RADIUS_KM, 1e-6
    if method == "haversine":
        return haversine_km(lat1, lng1, lat2, lng2), MEAN_EARTH_RADIUS_KM, 1e-6
    if method == "geodesic":
        # The ellipsoid is within 0.7 % of the sphere at any distance, so a
        # 1 % wider cover never misses a pair.
        return geodesic_km(lat1, lng1, lat2, lng2), MEAN_EARTH_RADIUS_KM, 0.01
    raise ValueError(f"unknown distance method {method!r}")


def radius_join(
    requests: DataFrame,
    providers: DataFrame,
    radius_km: Column | None = None,
    method: str = "cosine",
    request_lat: str = "lat",
    request_lng: str = "lng",
    provider_lat: str = "latitude",
    provider_lng: str = "longitude",
    salt: int = 8,
    broadcast_max_rows: int = 2_000_000,
    partitions: int | None = None,
    few_requests: bool = False,
) -> DataFrame:
    """Every (request, provider) pair with ``distance_km <= radius``, each once.

    ``requests`` and ``providers`` keep all their columns (names must not
    clash); the result adds ``distance_km``. ``method`` is ``cosine``
    (spherical law of cosines, R = 6371), ``haversine`` (R = 6371.0088) or
    ``geodesic`` (WGS84).
    """
    radius = F.col("radius") if radius_km is None else radius_km
    _, earth_r, pad = _distance(method, F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0.0))
    rq = requests.withColumn("_radius_km", radius.cast("double"))
    rc = request_cells(rq, F.col("_radius_km"), request_lat, request_lng, earth_r, pad)
    pc = provider_cells(providers, provider_lat, provider_lng)
    helpers: list[str] = []
    if method in ("cosine", "haversine"):
        rc = _with_trig(rc, request_lat, request_lng, _TRIG_R)
        pc = _with_trig(pc, provider_lat, provider_lng, _TRIG_P)
        dist = _pair_distance(method)
        helpers = [*_TRIG_R, *_TRIG_P]
    else:
        dist, _, _ = _distance(method, F.col(request_lat), F.col(request_lng),
                               F.col(provider_lat), F.col(provider_lng))
    key = list(_KEY)
    spark = requests.sparkSession
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism * 4,
                         int(spark.conf.get("spark.sql.shuffle.partitions")))
    if few_requests:
        joined = pc.join(F.broadcast(rc), key, "inner")
    elif providers.count() * len(CELL_SIZES_DEG) <= broadcast_max_rows:
        joined = rc.repartition(partitions).join(F.broadcast(pc), key, "inner")
    else:
        if salt > 1:
            pc = pc.withColumn("_salt", F.pmod(F.xxhash64(*providers.columns), F.lit(salt)))
            rc = rc.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
            key.append("_salt")
        joined = rc.repartition(partitions, *key).join(pc.repartition(partitions, *key), key, "inner")
    pairs = joined.withColumn("distance_km", dist)
    return pairs.filter(F.col("distance_km") <= F.col("_radius_km")).drop(*key, "_radius_km", *helpers)
