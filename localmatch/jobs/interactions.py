"""Jobs that build the training tables from bookings, messages and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from localmatch.operators import interactions as ia
from localmatch.sources.tables import Tables


def events(t: Tables) -> DataFrame:
    return ia.interaction_events(t.service_requests, t.messages, t.activity_logs)


def strength(t: Tables) -> DataFrame:
    return ia.interaction_strength(events(t))


def activity_provider_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider ids read from each activity log's metadata."""
    return ia.activity_provider_ids(Tables(spark, tables_dir).activity_logs)


def interaction_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four recent interaction signals as weighted events."""
    return events(Tables(spark, tables_dir))


def interaction_strength_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One strength row per (user, provider)."""
    return strength(Tables(spark, tables_dir))


def training_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent bookings with matching activity, plus recent provider views."""
    t = Tables(spark, tables_dir)
    return ia.training_events(t.service_requests, t.activity_logs)


def interaction_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input sizes of both trainers and whether each has enough to train."""
    t = Tables(spark, tables_dir)
    hybrid = ia.summary(strength(t), "hybrid")
    second = ia.summary(ia.training_events(t.service_requests, t.activity_logs), "training")
    return hybrid.unionByName(second)


def hybrid_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether hybrid ranking may run, for enabled false and true."""
    return ia.hybrid_gate(Tables(spark, tables_dir).service_requests)


def requests_with_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking paired with its seeker's logs naming its provider."""
    t = Tables(spark, tables_dir)
    return ia.requests_with_activity(t.service_requests, t.activity_logs).select(
        "booking_id", "log_id", "metadata"
    )


def item_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every provider seen in the interactions."""
    t = Tables(spark, tables_dir)
    return ia.item_features(strength(t), t.provider_profiles, t.services, t.service_requests)


def item_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and threshold tags of every interaction item with a profile."""
    t = Tables(spark, tables_dir)
    feats = ia.item_features(strength(t), t.provider_profiles, t.services, t.service_requests)
    return ia.item_tags(feats)


def item_tags_basic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, certificate and approval tags of the second trainer's items."""
    t = Tables(spark, tables_dir)
    ev = ia.training_events(t.service_requests, t.activity_logs)
    return ia.item_tags_basic(ev, t.provider_profiles)


def id_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense user and item indices in order of first appearance."""
    return ia.id_index(strength(Tables(spark, tables_dir)))


def interaction_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted sparse matrix entries of the interactions."""
    s = strength(Tables(spark, tables_dir))
    return ia.interaction_matrix(s, ia.id_index(s), weighted=True)


def item_feature_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity and tag features of every indexed item, weighted to sum to one."""
    t = Tables(spark, tables_dir)
    s = strength(t)
    tags = ia.item_tags(ia.item_features(s, t.provider_profiles, t.services, t.service_requests))
    return ia.item_feature_matrix(ia.id_index(s), tags)


def split_interactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded train/test split of the interaction pairs, by user and by pair."""
    return ia.split_interactions(strength(Tables(spark, tables_dir)).select("user_id", "item_id"))
