"""Jobs over providers, services, categories and requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localmatch.functions.skills import skills_from_text
from localmatch.operators import categories as cat
from localmatch.operators import loading, providers as prov
from localmatch.operators.requests import normalize_locations, validate_requests
from localmatch.sources.store import new_run_dir, write_table
from localmatch.sources.tables import Tables, load_tables


def load_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of every table read with its declared schema."""
    return load_tables(spark, tables_dir)


def table_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of users, categories, providers and services."""
    t = Tables(spark, tables_dir)
    return prov.table_counts(t.users, t.service_categories, t.provider_profiles, t.services)


def validate_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored request with defaults applied and its failing fields."""
    return validate_requests(Tables(spark, tables_dir).search_requests).select(
        "request_id", "lat", "lng", "category", "radius", "limit", "offset", "user_id",
        "is_valid", "errors",
    )


def normalize_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request coordinates range-checked and rounded to 6 decimals."""
    return normalize_locations(Tables(spark, tables_dir).search_requests)


def eligible_providers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers that may be recommended."""
    return prov.eligible_providers(Tables(spark, tables_dir).provider_profiles)


def with_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's point value where both coordinates exist."""
    return prov.with_point(Tables(spark, tables_dir).provider_profiles)


def provider_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active-service statistics per provider."""
    t = Tables(spark, tables_dir)
    return prov.provider_stats(t.provider_profiles, t.services, t.service_requests)


def provider_quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content-ranking quality score per provider."""
    t = Tables(spark, tables_dir)
    return prov.provider_quality_scores(t.provider_profiles, t.services, t.service_requests)


def provider_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider feature snapshot of active providers."""
    t = Tables(spark, tables_dir)
    return prov.provider_features(t.provider_profiles, t.services, t.service_requests)


def provider_features_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking features of every provider, with certificate and employee skills."""
    t = Tables(spark, tables_dir)
    return prov.provider_features_batch(t.provider_profiles, t.services, t.service_requests,
                                        t.employees)


def provider_profile_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile features over all services and employees of every provider."""
    t = Tables(spark, tables_dir)
    return prov.provider_profile_features(t.provider_profiles, t.services, t.service_requests,
                                          t.employees)


def provider_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, category, service count and mean rating of every provider."""
    t = Tables(spark, tables_dir)
    return prov.provider_report(t.provider_profiles, t.services, t.service_requests)


def providers_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active providers per category text."""
    return prov.providers_by_category(Tables(spark, tables_dir).provider_profiles)


def certificate_skills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills named by each provider's certificates."""
    return prov.provider_certificate_skills(Tables(spark, tables_dir).provider_profiles)


def has_certificates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both certificate flags of each provider."""
    return prov.provider_certificate_flags(Tables(spark, tables_dir).provider_profiles)


def provider_skills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certificate and active employees' skills of each provider, with their count."""
    t = Tables(spark, tables_dir)
    return prov.provider_skills(t.provider_profiles, t.employees)


def skills_from_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword and long-word skills of each service's title and description."""
    s = Tables(spark, tables_dir).services
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    return s.select(F.col("id").alias("service_id"), F.array_sort(skills_from_text(text)).alias("skills"))


def category_children_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct children of each parent category."""
    return cat.category_children(Tables(spark, tables_dir).service_categories)


def category_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-to-category paths of every reachable category."""
    return cat.category_paths(Tables(spark, tables_dir).service_categories)


def category_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit of every offered provider category to every wanted request category."""
    t = Tables(spark, tables_dir)
    return cat.category_scores(t.search_requests, t.provider_profiles, t.service_categories).select(
        "wanted", "offered", "category_score"
    )


def recent_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings of the 30 days before the reference time."""
    return loading.recent(Tables(spark, tables_dir).service_requests)


def link_services_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service rows given by names, resolved back to provider and category ids."""
    t = Tables(spark, tables_dir)
    rows = (
        t.services.alias("s")
        .join(t.provider_profiles.select(F.col("id").alias("pid"), "business_name"),
              F.col("s.provider_id") == F.col("pid"), "left")
        .join(t.service_categories.select(F.col("id").alias("cid"), F.col("name").alias("category_name")),
              F.col("s.category_id") == F.col("cid"), "left")
        .select(F.col("s.id").alias("row_id"), F.col("s.title").alias("title"), "business_name",
                "category_name")
    )
    return loading.link_services(rows, t.provider_profiles, t.service_categories)


def insert_if_absent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers after appending the change feed's new inserts, applied twice.

    The target starts as a copy of the stored providers in a fresh run
    folder; the second application must append nothing.
    """
    t = Tables(spark, tables_dir)
    target = os.path.join(new_run_dir(spark, "insert_if_absent"), "provider_profiles")
    write_table(t.provider_profiles, target)
    rows = loading.first_inserts(t.provider_changes)
    loading.insert_if_absent(target, rows)
    again = loading.insert_if_absent(target, rows)
    if again:
        raise RuntimeError(f"a repeated insert appended {again} rows")
    return spark.read.parquet(target)
