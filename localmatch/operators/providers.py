"""Provider selection, statistics and feature tables.

All booking statistics reach bookings through ``service_id``: bookings are
first reduced to one row per service (a partial aggregate, so popular
services cost no more than others), then rolled up per provider. Providers
are never joined to raw bookings, so no provider x booking fan-out happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localmatch.functions.json import has_certificates_array, has_certificates_truthy
from localmatch.functions.scoring import content_quality
from localmatch.functions.skills import certificate_skills



def empty_strings():
    return F.array().cast("array<string>")


def eligible_providers(providers: DataFrame) -> DataFrame:
    """Providers that may be recommended: active, status exactly 'active', both coordinates.

    A plain filter, pushed into the Parquet scan.
    """
    return providers.filter(
        (F.col("is_active") == F.lit(True))
        & (F.col("status") == F.lit("active"))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select(
        "id",
        "user_id",
        "category",
        "business_name",
        "latitude",
        "longitude",
        "is_approved",
        "certificates",
        "employee_count",
    )


def with_point(providers: DataFrame) -> DataFrame:
    """A ``point`` struct where both coordinates exist (zero included), else null."""
    point = F.when(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lng")),
    )
    return providers.select(F.col("id").alias("provider_id"), point.alias("point"))


def booking_stats_by_service(bookings: DataFrame) -> DataFrame:
    """One row per service: booking count, completed count and rating sum and count."""
    return bookings.filter(F.col("service_id").isNotNull()).groupBy("service_id").agg(
        F.count("id").alias("bookings"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.sum("seeker_rating").alias("rating_sum"),
        F.count("seeker_rating").alias("rating_n"),
    )


def service_rollup(services: DataFrame, bookings: DataFrame, active_only: bool) -> DataFrame:
    """Per provider: services, bookings, completed bookings and rating sums."""
    svc = services.filter(F.col("provider_id").isNotNull())
    if active_only:
        svc = svc.filter(F.col("is_active") == F.lit(True))
    per_service = booking_stats_by_service(bookings)
    return (
        svc.select(F.col("id").alias("service_id"), "provider_id")
        .join(per_service, "service_id", "left")
        .groupBy("provider_id")
        .agg(
            # One row per service after the left join, so a plain count is
            # the distinct service count without an Expand.
            F.count("service_id").alias("service_count"),
            F.coalesce(F.sum("bookings"), F.lit(0)).alias("request_count"),
            F.coalesce(F.sum("completed"), F.lit(0)).alias("completed_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.coalesce(F.sum("rating_n"), F.lit(0)).alias("rating_n"),
        )
    )


def _stats_columns(zero_rating: bool = True) -> list:
    mean = F.col("rating_sum") / F.col("rating_n")
    return [
        F.coalesce(F.col("service_count"), F.lit(0)).cast("bigint").alias("service_count"),
        F.coalesce(F.col("request_count"), F.lit(0)).cast("bigint").alias("request_count"),
        (
            F.when(F.col("rating_n") > 0, mean).otherwise(F.lit(0.0))
            if zero_rating
            else F.when(F.col("rating_n") > 0, mean)
        ).alias("avg_rating"),
    ]


def provider_stats(providers: DataFrame, services: DataFrame, bookings: DataFrame) -> DataFrame:
    """Active-service statistics per provider, as the content ranking uses them.

    ``service_count`` counts distinct active services, ``request_count`` the
    bookings of those services of any status, ``avg_rating`` the mean
    non-null rating (0 when none).
    """
    rollup = service_rollup(services, bookings, active_only=True)
    return providers.select(F.col("id").alias("provider_id")).join(
        rollup, "provider_id", "left"
    ).select("provider_id", *_stats_columns())


def provider_quality_scores(
    providers: DataFrame, services: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Content-ranking quality per provider: the mean of its present signals."""
    stats = provider_stats(providers, services, bookings)
    joined = providers.select(
        F.col("id").alias("provider_id"),
        "employee_count",
        "is_approved",
        has_certificates_truthy(F.col("certificates")).alias("has_certificates"),
    ).join(stats, "provider_id", "left")
    quality, count = content_quality(
        "employee_count",
        "is_approved",
        "has_certificates",
        "service_count",
        "request_count",
        "avg_rating",
    )
    return joined.select(
        "provider_id",
        "service_count",
        "request_count",
        "avg_rating",
        count.alias("signal_count"),
        quality.alias("quality_score"),
    )


def provider_features(providers: DataFrame, services: DataFrame, bookings: DataFrame) -> DataFrame:
    """The provider feature snapshot: flags, ratings and counts per active provider.

    Over all the provider's services, active or not. Coordinates may be null.
    """
    active = providers.filter(
        (F.col("is_active") == F.lit(True)) & (F.col("status") == F.lit("active"))
    )
    rollup = service_rollup(services, bookings, active_only=False)
    return active.select(
        F.col("id").alias("provider_id"),
        "user_id",
        "category",
        "latitude",
        "longitude",
        F.coalesce("employee_count", F.lit(0)).cast("int").alias("employee_count"),
        F.when(F.col("is_approved") == F.lit(True), 1).otherwise(0).alias("is_approved"),
        F.when(has_certificates_array(F.col("certificates")), 1).otherwise(0).alias(
            "has_certificates"
        ),
    ).join(rollup, "provider_id", "left").select(
        "provider_id",
        "user_id",
        "category",
        "latitude",
        "longitude",
        "employee_count",
        "is_approved",
        "has_certificates",
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n"))
        .otherwise(F.lit(0.0))
        .alias("avg_rating"),
        F.coalesce(F.col("service_count"), F.lit(0)).cast("bigint").alias("total_services"),
        F.coalesce(F.col("completed_count"), F.lit(0)).cast("bigint").alias(
            "total_completed_requests"
        ),
    )


def employee_skills(employees: DataFrame, active_only: bool, drop_empty: bool) -> DataFrame:
    """Per provider, the sorted distinct skill strings of its employees, text kept exactly."""
    emp = employees.filter(F.col("organization_id").isNotNull())
    if active_only:
        emp = emp.filter(F.col("is_active") == F.lit(True))
    skills = emp.select("organization_id", F.explode("skills").alias("skill")).filter(
        F.col("skill").isNotNull()
    )
    if drop_empty:
        skills = skills.filter(F.col("skill") != "")
    # Distinct (provider, skill) first: a partial aggregate, so a provider
    # with very many employees still ships one row per distinct skill.
    return (
        skills.distinct()
        .groupBy("organization_id")
        .agg(F.array_sort(F.collect_list("skill")).alias("employee_skills"))
        .withColumnRenamed("organization_id", "provider_id")
    )


def _feature_batch(
    providers: DataFrame,
    services: DataFrame,
    bookings: DataFrame,
    employees: DataFrame,
    all_services: bool,
) -> DataFrame:
    rollup = service_rollup(services, bookings, active_only=not all_services)
    skills = employee_skills(employees, active_only=not all_services, drop_empty=all_services)
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        providers.select(
            F.col("id").alias("provider_id"),
            "business_name",
            "category",
            F.coalesce("employee_count", F.lit(0)).cast("int").alias("employee_count"),
            "is_approved",
            has_certificates_truthy(F.col("certificates")).alias("has_certificates"),
            F.when(both, F.col("latitude")).alias("latitude"),
            F.when(both, F.col("longitude")).alias("longitude"),
            certificate_skills(F.col("certificates")).alias("certificate_skills"),
        )
        .join(rollup, "provider_id", "left")
        .join(skills, "provider_id", "left")
        .select(
            "provider_id",
            "business_name",
            "category",
            "employee_count",
            "is_approved",
            "has_certificates",
            *_stats_columns(),
            "latitude",
            "longitude",
            "certificate_skills",
            F.coalesce("employee_skills", empty_strings()).alias("employee_skills"),
        )
    )


def provider_features_batch(
    providers: DataFrame, services: DataFrame, bookings: DataFrame, employees: DataFrame
) -> DataFrame:
    """Ranking features of every provider: active-service stats, skills of active employees."""
    return _feature_batch(providers, services, bookings, employees, all_services=False)


def provider_profile_features(
    providers: DataFrame, services: DataFrame, bookings: DataFrame, employees: DataFrame
) -> DataFrame:
    """Profile features over all services and all employees; empty skill strings dropped."""
    return _feature_batch(providers, services, bookings, employees, all_services=True)


def provider_skills(providers: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct union of certificate skills and active employees' skills, with its size."""
    emp = employee_skills(employees, active_only=True, drop_empty=False)
    skills = F.array_sort(
        F.array_union(
            certificate_skills(F.col("certificates")),
            F.coalesce("employee_skills", empty_strings()),
        )
    )
    return (
        providers.select(F.col("id").alias("provider_id"), "certificates")
        .join(emp, "provider_id", "left")
        .select("provider_id", skills.alias("skills"))
        .withColumn("skill_count", F.size("skills").cast("int"))
    )


def provider_certificate_skills(providers: DataFrame) -> DataFrame:
    return providers.select(
        F.col("id").alias("provider_id"), certificate_skills(F.col("certificates")).alias("skills")
    )


def provider_certificate_flags(providers: DataFrame) -> DataFrame:
    return providers.select(
        F.col("id").alias("provider_id"),
        has_certificates_truthy(F.col("certificates")).alias("truthy"),
        has_certificates_array(F.col("certificates")).alias("array"),
    )


def provider_report(providers: DataFrame, services: DataFrame, bookings: DataFrame) -> DataFrame:
    """Name, category, distinct service count and mean rating (null if none) per provider."""
    rollup = service_rollup(services, bookings, active_only=False)
    return providers.select(
        F.col("id").alias("provider_id"), "business_name", "category"
    ).join(rollup, "provider_id", "left").select(
        "provider_id",
        "business_name",
        "category",
        F.coalesce("service_count", F.lit(0)).cast("bigint").alias("service_count"),
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("avg_rating"),
    )


def providers_by_category(providers: DataFrame) -> DataFrame:
    """Active providers per category text, exactly as stored (null is one group)."""
    return (
        providers.filter(
            (F.col("is_active") == F.lit(True)) & (F.col("status") == F.lit("active"))
        )
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("provider_count"))
    )


def table_counts(users: DataFrame, categories: DataFrame, providers: DataFrame,
                 services: DataFrame) -> DataFrame:
    """Row counts of the four core tables after a load, nothing filtered."""
    parts = [
        ("Users", users),
        ("Categories", categories),
        ("Providers", providers),
        ("Services", services),
    ]
    out = None
    for label, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out
