"""Where jobs write, and versioned tables that readers can trust.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. A versioned table keeps every version in its own
directory and publishes a version by writing a small metadata table last:
a version without metadata is incomplete and invisible to readers, so
readers see either the old or the new version, never a mix. Nothing is
overwritten or deleted; a retried version writes to a fresh directory.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` from the session.

    Only a local session without one gets a private temporary folder; a
    cluster session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="localmatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the working root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(work_root(spark), "localmatch", name, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    Reading back cuts the lineage: later steps start from the files, and a
    lost executor never forces the upstream plan to be recomputed.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """Numbered versions of a set of tables under one root folder.

    ``{root}/v{n}-{id}/{part}`` holds a version's tables and
    ``{root}/_meta/version={n}`` its metadata, written last.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _meta_path(self) -> str:
        return os.path.join(self.root, "_meta")

    def versions(self) -> DataFrame | None:
        """Metadata rows of complete versions, or None when there is none."""
        try:
            return self.spark.read.parquet(self._meta_path())
        except AnalysisException:
            return None

    def latest(self) -> dict | None:
        meta = self.versions()
        if meta is None:
            return None
        row = meta.orderBy(F.col("version").desc()).select("version", "data_dir").first()
        return None if row is None else row.asDict()

    def next_version(self) -> int:
        meta = self.versions()
        if meta is None:
            return 1
        top = meta.agg(F.max("version")).first()[0]
        return 1 if top is None else int(top) + 1

    def begin(self) -> tuple[int, str]:
        """Reserve the next version number and a fresh data folder for it."""
        n = self.next_version()
        return n, os.path.join(self.root, f"v{n}-{uuid.uuid4().hex[:12]}")

    def publish(self, version: int, data_dir: str, **info) -> None:
        """Write the version's metadata; after this, readers see the version."""
        created = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = {"data_dir": data_dir, "created_at": created, **info}
        df = self.spark.createDataFrame([row]).withColumn("version", F.lit(version).cast("bigint"))
        df.coalesce(1).write.mode("append").partitionBy("version").parquet(self._meta_path())

    def read(self, part: str, version: int | None = None) -> DataFrame | None:
        """One table of the latest (or the given) complete version."""
        meta = self.versions()
        if meta is None:
            return None
        if version is None:
            info = self.latest()
        else:
            found = meta.filter(F.col("version") == version).select("version", "data_dir").first()
            info = None if found is None else found.asDict()
        if info is None:
            return None
        return self.spark.read.parquet(os.path.join(info["data_dir"], part)).withColumn(
            "version", F.lit(int(info["version"])).cast("bigint")
        )
