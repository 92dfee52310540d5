"""Dated versions of the providers, from a snapshot and its change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def provider_history(providers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per provider and longest period with unchanged fields.

    ``providers`` is the state before all changes. ``valid_from`` (included) is null for that state,
    ``valid_to`` (excluded) is null for what still holds. Inserts and updates set all fields, deletes
    remove the provider; changes without fields or of another kind do nothing. Of changes at the
    same time the one with the highest id counts.
    """
    fields = changes.schema["after"].dataType.fieldNames()
    sets = F.col("op").isin("insert", "update") & F.col("after").isNotNull()
    state = F.struct(F.when(sets, F.col("after")).alias("state"))
    moments = changes.filter(sets | (F.col("op") == "delete")).groupBy("provider_id", "changed_at")
    moments = moments.agg(F.max_by(state, "change_id").alias("last"))
    moments = moments.select("provider_id", F.col("changed_at").alias("valid_from"), "last.state")
    first = providers.select(
        F.col("id").alias("provider_id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.struct(*fields).alias("state"),
    )
    in_time = Window.partitionBy("provider_id").orderBy(F.asc_nulls_first("valid_from"))
    before = F.lag("state").over(in_time)
    turns = first.unionByName(moments).withColumn("same", F.col("state").eqNullSafe(before))
    periods = turns.filter("not same").withColumn("valid_to", F.lead("valid_from").over(in_time))
    version = F.row_number().over(in_time).alias("version")
    return periods.filter("state is not null").select(
        "provider_id", version, "valid_from", "valid_to", *(f"state.{f}" for f in fields)
    )


def providers_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The providers as they were at ``time``, with the columns of the snapshot that changes touch."""
    at = F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    holds = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return history.filter(begun & holds).withColumnRenamed("provider_id", "id").drop(
        "version", "valid_from", "valid_to"
    )
