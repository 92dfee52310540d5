"""Alerts and request rates while the request log arrives.

Every micro-batch drops late rows, adds the rest to the counts of the last few
minutes and closes the windows that no row can join any more. Closed windows
give the request rate by status, and either continue the running breach of a rule
or end it. A breach that has lasted long enough is announced at once; its end
follows when it is known.

What one batch hands to the next is small: the counts of minutes whose windows
are still open, and at most one running breach for each rule. It is stored
under the batch's number like every output, so a batch that runs again after a
failure starts from the same state and writes nothing twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from localmatch.operators import metrics
from localmatch.sources.schemas import REQUEST_LOG
from localmatch.streaming.request_metrics import keep_on_time, with_place
from localmatch.streaming.sinks import BatchSink, read_table_stream

RUNS_SCHEMA = "rule string, start long, last long, announced boolean"


def continue_breaches(windows: DataFrame, running: DataFrame) -> DataFrame:
    """Join the breaches in newly closed windows to those that were running.

    ``running`` and the result are runs of consecutive window ends in minutes:
    ``rule``, ``start``, ``last`` and ``announced``, whether the run was already announced.
    """
    rules = F.array(
        F.when(metrics.p95_from_buckets("requests") > metrics.P95_THRESHOLD_S, F.lit("latency")),
        F.when(F.col("errors") > metrics.ERROR_SHARE_THRESHOLD * F.col("requests"), F.lit("errors")),
    )
    breaching = windows.select(
        F.explode(F.array_compact(rules)).alias("rule"),
        F.col("_end").alias("start"),
        F.col("_end").alias("last"),
        F.lit(False).alias("announced"),
    )
    in_time = Window.partitionBy("rule").orderBy("start")
    joined = F.col("start") == F.lag("last").over(in_time) + 1
    parts = running.unionByName(breaching).withColumn("_new", F.when(joined, 0).otherwise(1))
    parts = parts.withColumn("_run", F.sum("_new").over(in_time))
    return parts.groupBy("rule", "_run").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.max("announced").alias("announced")
    ).drop("_run")


def _sustained(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("last") - F.col("start") >= metrics.SUSTAIN_MINUTES)


def _alerts(runs: DataFrame) -> DataFrame:
    at = lambda minute: metrics.minute_to_ts(minute)
    return _sustained(runs).select(
        "rule",
        at(F.col("start")).alias("breach_start"),
        at(F.col("start") + metrics.SUSTAIN_MINUTES).alias("fired_at"),
        at(F.col("last")).alias("breach_end"),
    )


def _rates(windows: DataFrame) -> DataFrame:
    rate = (F.col("requests") / (60.0 * metrics.WINDOW_MINUTES)).alias("rate_per_s")
    return windows.select("window_end", "status", "requests", rate)


@dataclass
class AlertStream:
    """The stream's outputs under ``out_dir``.

    ``announced`` has each alert once, when it fires; ``ended`` the same alert with its
    end; ``rates`` the request rate by status of every closed window.
    """

    spark: SparkSession
    out_dir: str
    delay_minutes: int = 10

    def __post_init__(self):
        sink = lambda name: BatchSink(self.spark, os.path.join(self.out_dir, name))
        self.announced, self.ended, self.rates = sink("announced"), sink("ended"), sink("rates")
        self._minutes, self._runs, self._progress = sink("minutes"), sink("runs"), sink("progress")

    def _newest_before(self, batch_id: int) -> int | None:
        row = None
        if batch_id:
            row = self._progress.read_batch(batch_id - 1).first()
        return None if row is None else row["max_us"]

    def _closed_until(self, newest_us: int | None) -> int:
        """The last window end that no later row can reach, in minutes."""
        return -1 if newest_us is None else newest_us // metrics.MICROS_PER_MINUTE - self.delay_minutes

    def _state(self, batch_id: int) -> tuple[DataFrame | None, DataFrame]:
        if batch_id < 0:
            return None, self.spark.createDataFrame([], RUNS_SCHEMA)
        return self._minutes.read_batch(batch_id), self._runs.read_batch(batch_id)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self._progress.is_committed(batch_id):
            return
        newest = self._newest_before(batch_id)
        before = self._closed_until(newest)
        minutes, running = self._state(batch_id - 1)
        counts = metrics.per_minute(keep_on_time(batch, newest, self.delay_minutes), ["status"])
        counts = counts if minutes is None else counts.unionByName(minutes)
        values = [c for c in counts.columns if c not in ("minute", "status")]
        counts = counts.groupBy("minute", "status").agg(*(F.sum(c).alias(c) for c in values))
        counts = counts.checkpoint(eager=True)
        latest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        newest = max((x for x in (newest, latest) if x is not None), default=None)
        until = self._closed_until(newest)
        closed = metrics.to_windows(counts, ["status"]).filter(F.col("_end").between(before + 1, until))
        self.rates.write(_rates(closed), batch_id)
        runs = continue_breaches(self._all_statuses(closed), running).checkpoint(eager=True)
        self.announced.write(_alerts(runs.filter("not announced")).drop("breach_end"), batch_id)
        self.ended.write(_alerts(runs.filter(F.col("last") < until)), batch_id)
        fired = F.col("last") - F.col("start") >= metrics.SUSTAIN_MINUTES
        self._runs.write(runs.filter(F.col("last") == until).withColumn("announced", fired), batch_id)
        still_open = F.col("minute") > until - metrics.WINDOW_MINUTES
        self._minutes.write(counts.filter(still_open), batch_id)
        self._progress.write(self.spark.createDataFrame([(newest,)], "max_us long"), batch_id)

    @staticmethod
    def _all_statuses(windows: DataFrame) -> DataFrame:
        values = ["requests", "errors", *metrics.BUCKET_COLUMNS]
        return windows.groupBy("_end").agg(*(F.sum(c).alias(c) for c in values))

    def run(self, tables_dir: str, files_per_batch: int | None = None) -> None:
        """Read all log files that have arrived since the last run."""
        log = read_table_stream(self.spark, tables_dir, "request_log", REQUEST_LOG, files_per_batch)
        query = (
            with_place(log)
            .writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", os.path.join(self.out_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _so_far(self) -> tuple[DataFrame, DataFrame] | None:
        """Open windows as if the stream ended here, and the breaches up to them."""
        last = self._progress.last_batch()
        if last is None:
            return None
        minutes, running = self._state(last)
        until = self._closed_until(self._progress.read_batch(last).first()["max_us"])
        windows = metrics.to_windows(minutes, ["status"]).filter(F.col("_end") > until)
        return windows, continue_breaches(self._all_statuses(windows), running)

    def alerts(self) -> DataFrame:
        """All alerts, with open windows counted in full: ``rule, breach_start, fired_at, breach_end``."""
        found = self._so_far()
        if found is None:
            schema = "rule string, breach_start timestamp, fired_at timestamp, breach_end timestamp"
            return self.spark.createDataFrame([], schema)
        return self.ended.read().unionByName(_alerts(found[1]))

    def request_rates(self) -> DataFrame:
        """Request rates of all windows by status, with open windows counted in full."""
        found = self._so_far()
        if found is None:
            schema = "window_end timestamp, status string, requests bigint, rate_per_s double"
            return self.spark.createDataFrame([], schema)
        return self.rates.read().unionByName(_rates(found[0]))
