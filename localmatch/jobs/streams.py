"""Jobs that run the streaming operators over the stored tables until drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from localmatch.plans.hybrid import RECOMMEND_COLUMNS
from localmatch.sources.store import new_run_dir
from localmatch.streaming.alerts import AlertStream
from localmatch.streaming.provider_features import maintain_provider_features
from localmatch.streaming.recommend import recommend_stream
from localmatch.streaming.request_metrics import request_metrics_stream


def recommend_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers written by the request stream, each request's ranking once."""
    answers, _ = recommend_stream(spark, tables_dir, new_run_dir(spark, "recommend_stream"))
    return answers.read().select(*RECOMMEND_COLUMNS)


def maintain_provider_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider feature snapshot after the whole change feed is applied."""
    store = maintain_provider_features(spark, tables_dir,
                                       new_run_dir(spark, "maintain_provider_features"))
    return store.read("snapshot").drop("version")


def request_metrics_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window request rate, cache share, errors and p95 from the streamed log."""
    return request_metrics_stream(spark, tables_dir, new_run_dir(spark, "request_metrics"))


def alert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency and error alerts raised from the streamed log, each once."""
    stream = AlertStream(spark, new_run_dir(spark, "alerts"))
    stream.run(tables_dir)
    return stream.alerts()
