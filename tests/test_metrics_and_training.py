"""Window metrics against brute force, alert episodes, dense indexing, splits and training quality."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from localmatch.operators import interactions as ia
from localmatch.operators import metrics
from localmatch.operators.indexing import dense_index

BASE = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def make_log(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, status string, latency_s double")


def test_window_counts_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(BASE + dt.timedelta(seconds=rng.randint(0, 3600)), rng.choice(["success", "cached", "error"]),
             rng.choice([0.01, 0.05, 0.07, 0.3, 0.6, 3.0, 12.0])) for _ in range(400)]
    got = {r["window_end"].replace(tzinfo=dt.timezone.utc): (r["requests"], r["cached"])
           for r in metrics.cache_hit_ratio(make_log(spark, rows)).collect()}
    expected = {}
    for ts, status, _ in rows:
        minute = ts.replace(second=0, microsecond=0)
        for k in range(1, 6):
            end = minute + dt.timedelta(minutes=k)
            n, c = expected.get(end, (0, 0))
            expected[end] = (n + 1, c + (status == "cached"))
    got_utc = {k.astimezone(dt.timezone.utc): v for k, v in got.items()}
    assert got_utc == expected


def test_p95_interpolation(spark):
    # 20 rows: 19 at 0.07 s and one at 3 s; r = 19 falls in the (0.05, 0.1] bucket.
    rows = [(BASE, "success", 0.07)] * 19 + [(BASE, "success", 3.0)]
    out = metrics.latency_histogram(make_log(spark, rows)).first()
    assert out["le_0_05"] == 0 and out["le_0_1"] == 19 and out["le_10"] == 20
    assert out["p95"] == pytest.approx(0.05 + 0.05 * 19 / 19)
    rows = [(BASE, "success", 11.0)] * 5
    assert metrics.latency_histogram(make_log(spark, rows)).first()["p95"] == 10.0


def test_alert_needs_six_breaching_window_ends(spark):
    slow = [(BASE + dt.timedelta(minutes=m, seconds=30), "success", 2.0) for m in range(0, 2)]
    errors = [(BASE + dt.timedelta(hours=2, minutes=m), "error", 0.01) for m in range(0, 1)]
    out = metrics.slo_alerts(make_log(spark, slow + errors)).orderBy("rule").collect()
    rules = {r["rule"]: r for r in out}
    # Two busy minutes breach windows ending 1..6 minutes later: six ends, one episode.
    assert rules["latency"]["breach_start"].replace(tzinfo=None) == (BASE + dt.timedelta(minutes=1)).replace(tzinfo=None)
    assert rules["latency"]["breach_end"].replace(tzinfo=None) == (BASE + dt.timedelta(minutes=6)).replace(tzinfo=None)
    # One error minute breaches only five window ends: no alert.
    assert "errors" not in rules


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "id long, key long")
    out = dense_index(df.repartition(7), [F.col("key").desc(), F.col("id")], "idx").toPandas()
    assert sorted(out["idx"]) == list(range(1000))
    assert list(out.sort_values("idx")["key"]) == sorted(out["key"], reverse=True)


def test_split_is_repeatable_and_balanced(spark):
    pairs = spark.range(20000).select((F.col("id") % 4000).alias("user_id"), F.col("id").alias("item_id"))
    a = ia.split_interactions(pairs).toPandas()
    b = ia.split_interactions(pairs.repartition(3)).toPandas()
    key = ["user_id", "item_id", "mode"]
    merged = a.merge(b, on=key)
    assert (merged["in_test_x"] == merged["in_test_y"]).all()
    pair_share = a[a["mode"] == "pair"]["in_test"].mean()
    assert abs(pair_share - 0.2) < 0.01
    by_user = a[a["mode"] == "user"].groupby("user_id")["in_test"].nunique()
    assert (by_user == 1).all()


def test_daily_training_stops_without_enough_data(spark, sf0001, tmp_path_factory):
    import os

    from localmatch.jobs.training import train_hybrid_model
    from localmatch.sources.store import VersionedTable
    from localmatch.sources.tables import Tables

    store = VersionedTable(spark, os.path.join(str(tmp_path_factory.mktemp("models")), "m"))
    row = train_hybrid_model(Tables(spark, sf0001), store, minimum=10**9).first()
    assert row["trained"] is False and row["version"] is None and row["precision"] is None
    assert row["interactions"] > 0
    assert store.latest() is None
