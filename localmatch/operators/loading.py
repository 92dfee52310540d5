"""Loading helpers: time windows, idempotent appends and name-to-id resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localmatch.sources.schemas import PROVIDER_PROFILES
from localmatch.sources.store import work_root

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)


def in_window(ts: str, as_of: dt.datetime, days: int) -> Column:
    """``as_of - days < ts <= as_of``: the lower bound is strict, nulls excluded."""
    # Text literals: a datetime would pass through the session's time zone.
    hi = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    lo = F.lit((as_of - dt.timedelta(days=days)).isoformat(sep=" ")).cast("timestamp_ntz")
    return (F.col(ts) > lo) & (F.col(ts) <= hi)


def recent(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30,
           ts: str = "created_at") -> DataFrame:
    """Rows created in the look-back window; pushed into the scan as a range filter."""
    return df.filter(in_window(ts, as_of, days))


def first_inserts(changes: DataFrame) -> DataFrame:
    """Per provider id, the earliest insert of the change feed, as a provider row."""
    inserts = changes.filter(F.col("op") == "insert")
    first = inserts.groupBy("provider_id").agg(
        F.min_by("after", F.struct("changed_at", "change_id")).alias("after")
    )
    cols = []
    for f in PROVIDER_PROFILES.fields:
        if f.name == "id":
            cols.append(F.col("provider_id").alias("id"))
        elif f.name in ("user_id", "location"):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"after.{f.name}").cast(f.dataType).alias(f.name))
    return first.select(*cols)


def rows_to_insert(target: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is new to ``target``, one per key (an anti-join)."""
    return rows.dropDuplicates([key]).join(target.select(key), key, "left_anti")


def insert_if_absent(target_path: str, rows: DataFrame, key: str = "id") -> int:
    """Append to the Parquet table at ``target_path`` only rows with a new key.

    Existing rows are never touched and a repeated run appends nothing.
    Returns the number of rows appended.
    """
    spark = rows.sparkSession
    work_root(spark)
    target = spark.read.parquet(target_path)
    new_rows = rows_to_insert(target, rows, key).select(*target.columns)
    # Materialise the rows before appending: the anti-join reads the target
    # that the append is about to extend.
    new_rows = new_rows.checkpoint(eager=True)
    count = new_rows.count()
    if count:
        new_rows.write.mode("append").parquet(target_path)
    return count


def link_services(rows: DataFrame, providers: DataFrame, categories: DataFrame) -> DataFrame:
    """Resolve business and category names of service rows to provider and category ids.

    Exact, case-sensitive matches; repeated business names fan out to every
    provider bearing the name, and unmatched rows give nothing.
    """
    prov = providers.select(F.col("id").alias("provider_id"), F.col("business_name"))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (
        rows.join(prov, "business_name", "inner")
        .join(cats, "category_name", "inner")
        .select("row_id", "title", "provider_id", "category_id")
    )
