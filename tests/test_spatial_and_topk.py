"""The grid radius join and the blocked top-k agree with brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from localmatch.functions.geo import cosine_law_km, geodesic_km, haversine_km
from localmatch.operators.radius import radius_join
from localmatch.operators.ranking import rank_page


def _points(seed: int, n: int):
    rng = random.Random(seed)
    anchors = [(89.95, 10.0), (-89.9, -170.0), (0.0, 179.99), (0.0, -179.99), (45.0, 0.0),
               (77.0, 100.0), (-76.0, 30.0)]
    out = []
    for i in range(n):
        a = anchors[i % len(anchors)]
        lat = max(-90.0, min(90.0, a[0] + rng.uniform(-1.5, 1.5)))
        lng = ((a[1] + rng.uniform(-2.5, 2.5) + 180.0) % 360.0) - 180.0
        out.append((lat, lng))
    return out


@pytest.mark.parametrize("method,fn", [("cosine", cosine_law_km), ("haversine", haversine_km),
                                       ("geodesic", geodesic_km)])
def test_grid_join_equals_brute_force(spark, method, fn):
    reqs = [(i, lat, lng, [1, 5, 10, 50, 100][i % 5]) for i, (lat, lng) in enumerate(_points(1, 120))]
    provs = [(1000 + i, lat, lng) for i, (lat, lng) in enumerate(_points(2, 600))]
    # Odd providers: a swapped coordinate past the pole and a point on the exact boundary.
    provs.append((5000, 100.0, 45.0))
    provs.append((5001, 45.0 + math.degrees(10.0 / 6371.0), 0.0))
    reqs.append((999, 45.0, 0.0, 10))
    rq = spark.createDataFrame(reqs, "request_id long, lat double, lng double, radius int")
    pv = spark.createDataFrame(provs, "provider_id long, latitude double, longitude double")
    got = {(r["request_id"], r["provider_id"]) for r in radius_join(rq, pv, method=method).collect()}
    shuffled = {(r["request_id"], r["provider_id"])
                for r in radius_join(rq, pv, method=method, broadcast_max_rows=0).collect()}
    assert shuffled == got
    brute = (
        rq.crossJoin(pv)
        .withColumn("d", fn("lat", "lng", "latitude", "longitude"))
        .filter(F.col("d") <= F.col("radius"))
    )
    expected = {(r["request_id"], r["provider_id"]) for r in brute.collect()}
    if method == "geodesic":
        # Lambert's formula is approximate; compare away from the boundary only.
        near = {(r["request_id"], r["provider_id"]) for r in brute.filter(
            F.abs(F.col("d") - F.col("radius")) < F.col("radius") * 1e-3).collect()}
        assert got - near == expected - near
    else:
        assert got == expected
    assert len(expected) > 100


def test_salted_join_equals_unsalted(spark):
    rq = spark.createDataFrame([(i, 40.0 + i * 0.001, -74.0, 10) for i in range(30)],
                               "request_id long, lat double, lng double, radius int")
    pv = spark.createDataFrame([(i, 40.0 + i * 0.0005, -74.0 + i * 0.0001) for i in range(300)],
                               "provider_id long, latitude double, longitude double")
    a = {tuple(r) for r in radius_join(rq, pv).select("request_id", "provider_id").collect()}
    b = {tuple(r) for r in radius_join(rq, pv, salt=4, broadcast_max_rows=0)
         .select("request_id", "provider_id").collect()}
    assert a == b and len(a) > 1000


@pytest.fixture
def spread_out(spark):
    """Small groups stay in shuffle partitions of their own, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_rank_page_equals_full_sort(spark):
    rng = random.Random(3)
    rows = []
    for req in range(12):
        for p in range(rng.randint(0, 60)):
            rows.append((req, p, round(rng.random(), 2), rng.random(), 3 if req % 3 == 0 else 0, 7))
    df = spark.createDataFrame(rows, "request_id long, provider_id long, score double, "
                                     "distance_km double, offset int, limit int")
    order = [F.col("score").desc(), F.col("distance_km").asc(), F.col("provider_id").asc()]
    got = {(r["request_id"], r["rank"]): (r["provider_id"], r["total"])
           for r in rank_page(df, order, salt=4).collect()}
    expected = {}
    by_req = {}
    for r in rows:
        by_req.setdefault(r[0], []).append(r)
    for req, items in by_req.items():
        items.sort(key=lambda r: (-r[2], r[3], r[1]))
        off, lim = items[0][4], items[0][5]
        for rank, r in enumerate(items, start=1):
            if off < rank <= off + lim:
                expected[(req, rank)] = (r[1], len(items))
    assert got == expected


def _km(a, b):
    (lat1, lng1), (lat2, lng2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))
