"""Distributed dense numbering of a sorted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localmatch.sources.store import work_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def dense_index(df: DataFrame, order: list[Column], out: str = "idx") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without a single-task window.

    The table is range-partitioned and sorted, each row gets its position
    within its partition, and per-partition row counts (one number per
    partition, however large the table) give each partition's offset. The
    sorted, numbered rows are checkpointed so both passes see one ordering.
    """
    work_root(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r["_pid"], r["n"]) for r in numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = df.sparkSession
    if not offsets:
        return numbered.withColumn(out, F.lit(None).cast("bigint")).drop("_pid", "_pos")
    off_df = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    return (
        numbered.join(F.broadcast(off_df), "_pid")
        .withColumn(out, F.col("_offset") + F.col("_pos"))
        .drop("_pid", "_pos", "_offset")
    )
