"""Typed reads: defaults for absent columns, failure on conflicting types, idempotent appends."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from localmatch.operators import loading
from localmatch.sources.schemas import PROVIDER_PROFILES
from localmatch.sources.tables import SchemaConflictError, read_table


def folder() -> str:
    return tempfile.mkdtemp(prefix="localmatch-test-", dir="/tmp")


def test_absent_columns_take_defaults_and_nulls_stay(spark):
    root = folder()
    spark.createDataFrame(
        [(1, "Plumbing", None), (2, None, 40.0)], "id long, category string, latitude double"
    ).write.parquet(os.path.join(root, "provider_profiles.parquet"))
    rows = {r["id"]: r for r in read_table(spark, root, "provider_profiles").collect()}
    assert rows[1]["status"] == "active" and rows[1]["is_active"] is True
    assert rows[1]["is_approved"] is False and rows[1]["employee_count"] == 0
    assert rows[1]["latitude"] is None and rows[2]["category"] is None
    assert rows[1]["business_name"] is None
    got = read_table(spark, root, "provider_profiles").schema
    assert [(f.name, f.dataType) for f in got] == [(f.name, f.dataType) for f in PROVIDER_PROFILES]


def test_conflicting_type_fails(spark):
    root = folder()
    spark.createDataFrame([(1, "not a number")], "id long, latitude string").write.parquet(
        os.path.join(root, "provider_profiles.parquet")
    )
    with pytest.raises(SchemaConflictError):
        read_table(spark, root, "provider_profiles")


def test_insert_if_absent_appends_once(spark):
    root = folder()
    target = os.path.join(root, "providers")
    base = spark.createDataFrame(
        [(1, 10, "Plumbing", "A", None, 1.0, 2.0, "active", True, None, 3, True)], PROVIDER_PROFILES
    )
    base.write.parquet(target)
    after = "struct<category string, business_name string, latitude double, longitude double, " \
            "status string, is_approved boolean, certificates string, employee_count int, is_active boolean>"
    # A made-up change feed: an insert of an existing id, two inserts of one
    # new id arriving out of order, and an update.
    changes = spark.createDataFrame(
        [
            (1, 1, "insert", "2026-10-01 00:00:00", ("X", "old id", None, None, "active", None, None, 1, True)),
            (2, 2, "insert", "2026-10-02 00:00:00", ("Moving", "later", None, None, "active", None, None, 2, True)),
            (3, 2, "insert", "2026-10-01 00:00:00", ("Moving", "first", None, None, "active", None, None, 2, True)),
            (4, 3, "update", "2026-10-01 00:00:00", ("HVAC", "update only", None, None, "active", None, None, 0, True)),
        ],
        f"change_id long, provider_id long, op string, changed_at string, after {after}",
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))
    rows = loading.first_inserts(changes)
    assert loading.insert_if_absent(target, rows) == 1
    assert loading.insert_if_absent(target, rows) == 0
    out = {r["id"]: r for r in spark.read.parquet(target).collect()}
    assert set(out) == {1, 2}
    assert out[1]["business_name"] == "A"
    assert out[2]["business_name"] == "first" and out[2]["user_id"] is None
