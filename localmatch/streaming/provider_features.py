"""Keeping the provider feature snapshot current from the provider change feed.

The change feed is read as a stream. Each micro-batch keeps the latest
change per provider (by ``changed_at``, then ``change_id``), applies only
changes newer than what the stored profiles already reflect (so arrival
order does not matter), and publishes one new version holding both the
updated profiles and the snapshot. Only the changed providers' features are
recomputed; all other snapshot rows are carried over. A version records its
batch id, so a batch replayed after a restart is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localmatch.operators.providers import provider_features
from localmatch.sources.schemas import PROVIDER_CHANGES, PROVIDER_PROFILES
from localmatch.sources.store import VersionedTable
from localmatch.sources.tables import Tables
from localmatch.streaming.sinks import read_table_stream

PROFILE_COLUMNS = [f.name for f in PROVIDER_PROFILES.fields]
CHANGE_FIELDS = [f.name for f in PROVIDER_CHANGES["after"].dataType.fields]


def _state_rows(profiles: DataFrame) -> DataFrame:
    """Profiles with the change key they reflect (none yet) and a deletion flag."""
    return profiles.select(
        *PROFILE_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
        F.lit(None).cast("bigint").alias("_change_id"),
        F.lit(False).alias("_deleted"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per provider: greatest (changed_at, change_id)."""
    key = F.struct("changed_at", "change_id")
    return changes.groupBy("provider_id").agg(
        F.max_by(F.struct("op", "after", "changed_at", "change_id"), key).alias("c")
    ).select("provider_id", "c.op", "c.after", "c.changed_at", "c.change_id")


def apply_changes(state: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(new_state, affected_ids)`` after applying the changes newer than the state."""
    latest = latest_changes(changes)
    current = state.select(
        F.col("id").alias("provider_id"),
        F.col("user_id").alias("_old_user_id"),
        F.col("_changed_at").alias("_cur_at"),
        F.col("_change_id").alias("_cur_id"),
    )
    newer = latest.join(current, "provider_id", "left").filter(
        F.col("_cur_at").isNull()
        | (F.struct("changed_at", "change_id") > F.struct("_cur_at", "_cur_id"))
    )
    deleted = F.col("op") == "delete"
    rows = newer.select(
        F.col("provider_id").alias("id"),
        F.col("_old_user_id").alias("user_id"),
        *[
            (
                F.lit(None).cast(PROVIDER_PROFILES[c].dataType)
                if c == "location"
                else F.when(~deleted, F.col(f"after.{c}")).cast(PROVIDER_PROFILES[c].dataType)
            ).alias(c)
            for c in PROFILE_COLUMNS
            if c not in ("id", "user_id")
        ],
        F.col("changed_at").alias("_changed_at"),
        F.col("change_id").alias("_change_id"),
        deleted.alias("_deleted"),
    )
    affected = newer.select("provider_id").distinct()
    kept = state.join(affected.withColumnRenamed("provider_id", "id"), "id", "left_anti")
    return kept.unionByName(rows.select(*state.columns)), affected


def maintain_provider_features(spark: SparkSession, tables_dir: str, out_dir: str,
                               files_per_batch: int | None = None) -> VersionedTable:
    """Run the change stream until drained; returns the store of published versions."""
    t = Tables(spark, tables_dir)
    store = VersionedTable(spark, os.path.join(out_dir, "store"))
    if store.latest() is None:
        version, data_dir = store.begin()
        _state_rows(t.provider_profiles).write.parquet(os.path.join(data_dir, "profiles"))
        provider_features(t.provider_profiles, t.services, t.service_requests).write.parquet(
            os.path.join(data_dir, "snapshot")
        )
        store.publish(version, data_dir, batch_id=-1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        meta = store.versions()
        if meta.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        state = store.read("profiles").drop("version")
        snapshot = store.read("snapshot").drop("version")
        new_state, affected = apply_changes(state, batch)
        new_state = new_state.checkpoint(eager=True)
        affected = affected.checkpoint(eager=True)
        live = new_state.filter(~F.col("_deleted")).select(*PROFILE_COLUMNS)
        ids = affected.withColumnRenamed("provider_id", "id")
        fresh = provider_features(
            live.join(ids, "id", "left_semi"),
            t.services.join(affected, "provider_id", "left_semi"),
            t.service_requests,
        )
        carried = snapshot.join(affected, "provider_id", "left_anti")
        version, data_dir = store.begin()
        new_state.write.parquet(os.path.join(data_dir, "profiles"))
        carried.unionByName(fresh).write.parquet(os.path.join(data_dir, "snapshot"))
        store.publish(version, data_dir, batch_id=int(batch_id))

    query = (
        read_table_stream(spark, tables_dir, "provider_changes", PROVIDER_CHANGES, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
