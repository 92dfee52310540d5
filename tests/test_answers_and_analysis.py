"""Stored answers across runs, nested responses, the SQL distance function, filled locations and history."""

from __future__ import annotations

import datetime as dt

import pytest

from localmatch.functions.geo import haversine_km, register_distance_function
from localmatch.operators import references
from localmatch.operators.history import provider_history, providers_at
from localmatch.operators.interactions import activity_provider_ids
from localmatch.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return Tables(spark, sf0001)


def test_sql_text_can_measure_distances(spark):
    register_distance_function(spark)
    rows = [(0.0, 0.0, 0.0, 180.0), (51.5, -0.1, 48.9, 2.4), (1.0, 2.0, 1.0, 2.0), (None, 1.0, 2.0, 3.0), (-90.0, 5.0, 90.0, 9.0)]
    spark.createDataFrame(rows, "a double, b double, c double, d double").createOrReplaceTempView("points")
    found = spark.sql("SELECT a, b, c, d, distance_km(a, b, c, d) AS km FROM points")
    for r in found.withColumn("same", haversine_km("a", "b", "c", "d")).collect():
        assert r.km == r.same if r.km is None else r.km == pytest.approx(r.same, abs=1e-9)


def test_providers_at_a_time_are_one_row_each(spark, tables):
    history = provider_history(tables.provider_profiles, tables.provider_changes).checkpoint()
    before = providers_at(history, dt.datetime(2000, 1, 1))
    same = tables.provider_profiles.select(before.columns)
    assert before.exceptAll(same).isEmpty() and same.exceptAll(before).isEmpty()
    middle = providers_at(history, dt.datetime(2026, 10, 15))
    assert middle.count() == middle.select("id").distinct().count() > 0


def test_log_texts_are_not_sorted_to_find_what_they_refer_to(spark, sf0001):
    found = references._values(Tables(spark, sf0001), "activity_logs", "metadata.provider_id")
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    expected = activity_provider_ids(Tables(spark, sf0001).activity_logs).select("log_id", "provider_id")
    assert sorted(found.dropna().collect()) == sorted(expected.dropna().collect())
