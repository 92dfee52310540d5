"""Request-log metrics over sliding five-minute windows, and alerting on them.

Windows are five minutes long and end at every whole minute; a row at time
``ts`` belongs to the windows ending at the five whole minutes after it.
Rows are first reduced to one row per minute (a partial aggregate, so the
busiest minute costs no more than a quiet one), and each minute row is then
added to its five windows. Only windows holding rows appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_MINUTES = 5
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Latency histogram bucket upper bounds in seconds (the last bucket is +Inf).
LATENCY_BUCKETS = (0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)

# Alert thresholds: p95 latency in seconds, error share, and sustained breach length.
P95_THRESHOLD_S = 0.5
ERROR_SHARE_THRESHOLD = 0.05
SUSTAIN_MINUTES = 5


def bucket_column(bound: float) -> str:
    text = f"{bound:g}".replace(".", "_")
    return f"le_{text}"


BUCKET_COLUMNS = [bucket_column(b) for b in LATENCY_BUCKETS]


def minute_of(ts: str = "ts") -> Column:
    """Whole minutes since the epoch (UTC), whatever the session time zone."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def minute_to_ts(minute: Column) -> Column:
    return F.timestamp_micros(minute * F.lit(MICROS_PER_MINUTE))


def per_minute(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts per minute (and optional keys): rows, cached, errors, latency buckets."""
    aggs = [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "cached").alias("cached"),
        F.count_if(F.col("status") == "error").alias("errors"),
    ] + [F.count_if(F.col("latency_s") <= b).alias(c) for b, c in zip(LATENCY_BUCKETS, BUCKET_COLUMNS)]
    return log.groupBy(minute_of("ts").alias("minute"), *(by or [])).agg(*aggs)


def to_windows(minutes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sum minute rows into the five windows each belongs to; ``window_end`` added."""
    value_cols = [c for c in minutes.columns if c not in {"minute", *(by or [])}]
    expanded = minutes.withColumn(
        "_end", F.explode(F.sequence(F.col("minute") + 1, F.col("minute") + WINDOW_MINUTES))
    )
    return (
        expanded.groupBy("_end", *(by or []))
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in value_cols])
        .withColumn("window_end", minute_to_ts(F.col("_end")))
    )


def p95_from_buckets(n: str = "requests") -> Column:
    """Linear interpolation of the 95th percentile inside the cumulative buckets."""
    r = F.col(n) * F.lit(0.95)
    expr = F.lit(LATENCY_BUCKETS[-1])
    bounds = list(LATENCY_BUCKETS)
    for i in reversed(range(len(bounds))):
        lo = 0.0 if i == 0 else bounds[i - 1]
        c = F.col(BUCKET_COLUMNS[i])
        c_prev = F.lit(0) if i == 0 else F.col(BUCKET_COLUMNS[i - 1])
        value = F.lit(lo) + F.lit(bounds[i] - lo) * (r - c_prev) / (c - c_prev)
        expr = F.when(c >= r, value).otherwise(expr)
    return expr


def request_rate(log: DataFrame) -> DataFrame:
    """Requests and requests per second per window and exact status."""
    minutes = log.groupBy(minute_of("ts").alias("minute"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return to_windows(minutes, ["status"]).select(
        "window_end",
        "status",
        "requests",
        (F.col("requests") / F.lit(60.0 * WINDOW_MINUTES)).alias("rate_per_s"),
    )


def window_metrics(log: DataFrame) -> DataFrame:
    """Per window: counts by kind and cumulative latency buckets."""
    return to_windows(per_minute(log))


def cache_hit_ratio(log: DataFrame) -> DataFrame:
    """Share of requests answered from cache per window, over all statuses."""
    return window_metrics(log).select(
        "window_end",
        "requests",
        "cached",
        (F.lit(100.0) * F.col("cached") / F.col("requests")).alias("hit_pct"),
    )


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative latency bucket counts and interpolated p95 per window."""
    w = window_metrics(log)
    return w.select(
        "window_end",
        F.col("requests").alias("n"),
        *BUCKET_COLUMNS,
        p95_from_buckets("requests").alias("p95"),
    )


def windows_to_stream_metrics(w: DataFrame) -> DataFrame:
    """Rate, cache share, errors and p95 per window, from window counts."""
    return w.select(
        "window_end",
        "requests",
        "cached",
        "errors",
        (F.col("requests") / F.lit(60.0 * WINDOW_MINUTES)).alias("rate_per_s"),
        (F.lit(100.0) * F.col("cached") / F.col("requests")).alias("hit_pct"),
        p95_from_buckets("requests").alias("p95"),
    )


def slo_alerts(log: DataFrame) -> DataFrame:
    """Latency and error alerts whose breach lasts five minutes (six window ends).

    Breaching window ends are grouped into runs of consecutive minutes per
    rule (gaps and islands). The window rows per rule are bounded by the
    minutes in the log's time range, not by its row count.
    """
    w = window_metrics(log).select(
        "_end",
        (p95_from_buckets("requests") > P95_THRESHOLD_S).alias("latency"),
        (F.col("errors") > F.lit(ERROR_SHARE_THRESHOLD) * F.col("requests")).alias("errors"),
    )
    breaches = w.select(
        "_end",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("latency"), F.lit("latency")),
                    F.when(F.col("errors"), F.lit("errors")),
                )
            )
        ).alias("rule"),
    )
    order = Window.partitionBy("rule").orderBy("_end")
    runs = breaches.withColumn("_grp", F.col("_end") - F.row_number().over(order))
    episodes = runs.groupBy("rule", "_grp").agg(
        F.min("_end").alias("_start"), F.max("_end").alias("_last"), F.count(F.lit(1)).alias("_len")
    )
    return episodes.filter(F.col("_len") >= SUSTAIN_MINUTES + 1).select(
        "rule",
        minute_to_ts(F.col("_start")).alias("breach_start"),
        minute_to_ts(F.col("_start") + SUSTAIN_MINUTES).alias("fired_at"),
        minute_to_ts(F.col("_last")).alias("breach_end"),
    )


def request_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50, p95 and p99 latency per status, within a rank error of ``n / accuracy``.

    ``percentile_approx`` is a mergeable sketch aggregate, so even a group
    holding most rows is summarised in parallel.
    """
    day = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col("ts")) / F.lit(MICROS_PER_DAY)).cast("int")
    )
    q = F.percentile_approx("latency_s", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return log.groupBy(day.alias("day"), "status").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "day",
        "status",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )
