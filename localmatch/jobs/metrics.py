"""Jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from localmatch.operators import metrics
from localmatch.sources.tables import Tables


def request_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per second by status over sliding five-minute windows."""
    return metrics.request_rate(Tables(spark, tables_dir).request_log)


def cache_hit_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of requests served from cache per window."""
    return metrics.cache_hit_ratio(Tables(spark, tables_dir).request_log)


def latency_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency buckets and p95 per window."""
    return metrics.latency_histogram(Tables(spark, tables_dir).request_log)


def slo_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency and error alerts sustained for five minutes."""
    return metrics.slo_alerts(Tables(spark, tables_dir).request_log)


def request_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily latency percentiles per status."""
    return metrics.request_latency_quantiles(Tables(spark, tables_dir).request_log)
