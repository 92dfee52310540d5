"""Request-log metrics maintained from the log read as a stream.

A row is late, and dropped, when its ``ts`` is more than ``delay`` older
than the largest ``ts`` of any row before it in file order. Spark's own
watermark only moves between micro-batches, so the rule is applied
exactly instead: every row gets the running maximum of the rows before it
(previous batches' maximum, then a prefix maximum in file order within the
batch, computed per chunk of rows and combined over the small table of
chunk maxima). Kept rows are reduced to per-minute counts, stored per
batch; a window is emitted once no row can still join it, that is once its
end is ``delay`` behind the newest row. All three sinks commit per batch,
so a restart never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from localmatch.operators import metrics
from localmatch.sources.schemas import REQUEST_LOG
from localmatch.streaming.sinks import BatchSink, read_table_stream

CHUNK_ROWS = 1 << 16


def with_place(log: DataFrame) -> DataFrame:
    """The streamed log with each row's file and number in it; files are in order of arrival, then of name."""
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("_file")
    return log.select("ts", "status", "latency_s", file, F.col("_metadata.row_index").alias("_row"))


def keep_on_time(batch: DataFrame, previous_max_us: int | None, delay_minutes: int) -> DataFrame:
    """Rows of a batch not later than ``delay_minutes`` behind any earlier row.

    ``previous_max_us`` is the newest ``ts`` of earlier batches, in epoch
    microseconds.
    """
    ordered = batch.withColumn("_chunk", F.floor(F.col("_row") / F.lit(CHUNK_ROWS)))
    in_chunk = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_max = ordered.groupBy("_file", "_chunk").agg(F.max("ts").alias("_cmax"))
    before_chunk = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunk_max.withColumn("_pmax", F.max("_cmax").over(before_chunk)).drop("_cmax")
    with_max = ordered.withColumn("_imax", F.max("ts").over(in_chunk)).join(
        chunk_prefix, ["_file", "_chunk"], "left"
    )
    prev = (
        F.timestamp_micros(F.lit(previous_max_us))
        if previous_max_us is not None
        else F.lit(None).cast("timestamp")
    )
    before = F.greatest(prev, F.col("_pmax"), F.col("_imax"))
    on_time = before.isNull() | (
        F.col("ts") >= before - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(delay_minutes))
    )
    return with_max.filter(on_time).select("ts", "status", "latency_s")


def request_metrics_stream(spark: SparkSession, tables_dir: str, out_dir: str,
                           delay_minutes: int = 10, files_per_batch: int | None = None) -> DataFrame:
    """Run the log stream until drained and return the metrics of every window."""
    minutes_sink = BatchSink(spark, os.path.join(out_dir, "minutes"))
    progress = BatchSink(spark, os.path.join(out_dir, "progress"))
    emitted = BatchSink(spark, os.path.join(out_dir, "windows"))
    delay = delay_minutes

    def handle(batch: DataFrame, batch_id: int) -> None:
        if progress.is_committed(batch_id):
            return
        done = progress.read()
        prev_max = None
        if done is not None:
            prev_max = done.filter(F.col("batch_id") < batch_id).agg(F.max("max_us")).first()[0]
        kept = keep_on_time(batch, prev_max, delay)
        minutes = metrics.per_minute(kept)
        minutes_sink.write(minutes, batch_id)
        batch_max = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        new_max = max([m for m in (prev_max, batch_max) if m is not None], default=None)
        per_minute_us = metrics.MICROS_PER_MINUTE
        if new_max is not None:
            final_to = new_max // per_minute_us - delay
            final_from = None if prev_max is None else prev_max // per_minute_us - delay
            all_minutes = minutes_sink.read()
            if final_from is not None:
                all_minutes = all_minutes.filter(F.col("minute") > final_from - metrics.WINDOW_MINUTES)
            sums = metrics.to_windows(
                all_minutes.groupBy("minute").agg(
                    *[F.sum(c).alias(c) for c in all_minutes.columns if c != "minute"]
                )
            )
            ready = sums.filter(F.col("_end") <= final_to)
            if final_from is not None:
                ready = ready.filter(F.col("_end") > final_from)
            emitted.write(metrics.windows_to_stream_metrics(ready), batch_id)
        progress.write(
            spark.createDataFrame([(int(batch_id), new_max)], "batch_id long, max_us long"),
            batch_id,
        )

    stream = with_place(read_table_stream(spark, tables_dir, "request_log", REQUEST_LOG, files_per_batch))
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    minutes = minutes_sink.read()
    if minutes is None:
        return spark.createDataFrame(
            [], "window_end timestamp, requests bigint, cached bigint, errors bigint, "
                "rate_per_s double, hit_pct double, p95 double"
        )
    total = minutes.groupBy("minute").agg(
        *[F.sum(c).alias(c) for c in minutes.columns if c != "minute"]
    )
    return metrics.windows_to_stream_metrics(metrics.to_windows(total))
