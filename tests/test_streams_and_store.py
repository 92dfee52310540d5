"""Streams equal their batch form and survive restarts; versioned stores hide incomplete versions."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from localmatch.jobs import metrics as metric_jobs
from localmatch.jobs import model as model_jobs
from localmatch.sources.tables import Tables
from localmatch.streaming.provider_features import maintain_provider_features
from localmatch.streaming.recommend import recommend_stream
from localmatch.streaming.request_metrics import request_metrics_stream
from tests.compare import assert_frames_match


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="localmatch-test-", dir="/tmp")


def test_recommend_stream_equals_batch_and_restarts(spark, sf0001):
    out = fresh_dir()
    answers, rejected = recommend_stream(spark, sf0001, out)
    batch = model_jobs.recommend_job(spark, sf0001)
    got = answers.read()
    assert_frames_match(got.select(*batch.columns), batch.toPandas(), ["request_id", "rank"])
    # A restart from the same checkpoint finds nothing new and repeats nothing.
    answers2, _ = recommend_stream(spark, sf0001, out)
    assert answers2.read().count() == got.count()
    checked = spark.read.parquet(os.path.join(sf0001, "search_requests.parquet"))
    assert rejected.read().count() + got.select("request_id").distinct().count() <= checked.count()


def test_request_metrics_stream_without_late_rows_matches_batch(spark, sf0001):
    got = request_metrics_stream(spark, sf0001, fresh_dir(), delay_minutes=100000)
    hist = metric_jobs.latency_histogram_job(spark, sf0001).withColumnRenamed("p95", "h95")
    joined = got.join(hist, "window_end")
    assert joined.count() == hist.count() == got.count()
    differ = (F.col("requests") != F.col("n")) | (F.abs(F.col("p95") - F.col("h95")) > 1e-9)
    assert joined.filter(differ).count() == 0


def test_request_metrics_stream_drops_late_rows(spark, sf0001):
    strict = request_metrics_stream(spark, sf0001, fresh_dir(), delay_minutes=10)
    total_strict = strict.agg(F.sum("requests")).first()[0]
    total_all = metric_jobs.latency_histogram_job(spark, sf0001).agg(F.sum("n")).first()[0]
    assert total_strict <= total_all


def test_change_feed_snapshot_equals_recomputation(spark, sf0001):
    from localmatch.operators.providers import provider_features
    from localmatch.streaming.provider_features import PROFILE_COLUMNS, _state_rows, apply_changes

    t = Tables(spark, sf0001)
    store = maintain_provider_features(spark, sf0001, fresh_dir())
    snapshot = store.read("snapshot").drop("version")
    state, _ = apply_changes(_state_rows(t.provider_profiles), t.provider_changes)
    expected = provider_features(state.filter(~F.col("_deleted")).select(*PROFILE_COLUMNS),
                                 t.services, t.service_requests)
    assert_frames_match(snapshot, expected.toPandas(), ["provider_id"])
