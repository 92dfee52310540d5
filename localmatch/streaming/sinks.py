"""An exactly-once table sink for ``foreachBatch`` and a file-stream reader.

Each micro-batch writes to a fresh folder and then appends one row
``(batch_id, path)`` to the sink's commit log. A batch already in the log
is skipped when Spark replays it after a restart, and a half-written
folder from a failed attempt is never listed, so readers see every batch
exactly once. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from localmatch.sources.tables import table_path


#: New files are handled together up to this size, so that many small ones don't each cost a batch.
BATCH_BYTES = 1 << 30


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                      files_per_batch: int | None = None) -> DataFrame:
    """A file stream over table ``name`` in ``tables_dir``: one file, or a folder of part files.

    A batch takes up to ``BATCH_BYTES`` of files, or the given number of them.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    # A plain path has to be a folder; a pattern, here of one letter, may also be a file.
    path = table_path(tables_dir, name)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


class BatchSink:
    """Per-batch folders under ``root`` plus a commit log of the finished ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_commits")

    def committed(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None

    def is_committed(self, batch_id: int) -> bool:
        log = self.committed()
        return log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch's rows once; returns False when the batch was already committed."""
        if self.is_committed(batch_id):
            return False
        path = os.path.join(self.root, f"batch-{batch_id}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(path)
        commit = self.spark.createDataFrame([(int(batch_id), path)], "batch_id long, path string")
        commit.coalesce(1).write.mode("append").parquet(self.log_path)
        return True

    def last_batch(self) -> int | None:
        """The highest committed batch number."""
        log = self.committed()
        return None if log is None else log.agg(F.max("batch_id")).first()[0]

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one committed batch."""
        path = self.committed().filter(F.col("batch_id") == batch_id).first()["path"]
        return self.spark.read.parquet(path)

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """All committed rows (the commit log lists one folder per batch)."""
        log = self.committed()
        paths = [] if log is None else [r["path"] for r in log.select("path").distinct().collect()]
        if not paths:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)
