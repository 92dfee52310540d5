"""Reading the marketplace tables with declared schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a directory of part
files). Reads always go through the declared schema; a stored column whose
type conflicts with it raises, and a column absent from the files takes its
DDL default on every row.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from localmatch.sources.schemas import COLUMN_DEFAULTS, MARKETPLACE_TABLES, TABLES

# Stored types that Spark's Parquet reader widens losslessly to the declared type.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()),
}


class SchemaConflictError(ValueError):
    """A stored column's type cannot be read as the declared type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if (stored, declared) in _WIDENINGS:
        return True
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    if isinstance(stored, T.StructType) and isinstance(declared, T.StructType):
        by_name = {f.name: f.dataType for f in stored.fields}
        return all(
            _compatible(by_name[f.name], f.dataType) for f in declared.fields if f.name in by_name
        )
    return False


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    defaults: dict[str, object] | None = None,
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; absent columns take ``defaults``.

    Only the file footers are consulted to find absent or conflicting
    columns; the data itself is scanned lazily by the returned plan.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for fld in schema.fields:
        if fld.name in stored and not _compatible(stored[fld.name], fld.dataType):
            raise SchemaConflictError(
                f"{path}: column {fld.name} is stored as {stored[fld.name].simpleString()}, "
                f"declared {fld.dataType.simpleString()}"
            )
    present = [f for f in schema.fields if f.name in stored]
    df = spark.read.schema(T.StructType(present)).parquet(path)
    cols: list[Column] = []
    for fld in schema.fields:
        if fld.name in stored:
            cols.append(F.col(fld.name))
        else:
            value = (defaults or {}).get(fld.name)
            cols.append(F.lit(value).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one marketplace table under ``root`` with its declared schema."""
    return read_with_schema(
        spark, table_path(root, name), TABLES[name], COLUMN_DEFAULTS.get(name)
    )


@dataclass
class Tables:
    """Lazily read marketplace tables under one root folder.

    Each table is read once per ``Tables`` object; the DataFrames are plain
    scans, so Catalyst still prunes columns and pushes filters per query.
    """

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        # Jobs store intermediate results with checkpoint(); resolve where.
        from localmatch.sources.store import work_root

        work_root(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def known_at(self, cutoff: dt.datetime) -> Tables:
        """The same tables without bookings, messages and activity created after ``cutoff``."""
        known = F.col("created_at") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
        events = ("service_requests", "messages", "activity_logs")
        return Tables(self.spark, self.root, {name: self.get(name).filter(known) for name in events})


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every marketplace table, read as declared.

    Nothing is filtered or deduplicated: ``row_count`` counts stored rows.
    The counts are one aggregate per table, combined with a union, so the
    job is a single Spark action however many tables there are.
    """
    parts = []
    for name in MARKETPLACE_TABLES:
        df = read_table(spark, root, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.lit(len(TABLES[name].fields)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
