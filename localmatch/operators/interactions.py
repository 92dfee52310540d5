"""User-provider interaction signals and the training tables built from them.

Bookings, messages and activity logs are turned into weighted events,
aggregated per (user, provider), indexed densely and expressed as sparse
matrix entries and item feature rows, all as long tables that never reach
the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localmatch.functions.json import has_certificates_array, provider_id_fields
from localmatch.operators.indexing import dense_index
from localmatch.operators.loading import DEFAULT_AS_OF, in_window
from localmatch.operators.providers import service_rollup

# Signal weights: (rating, weight) per interaction source.
BOOKING_SIGNAL = (5.0, 10)
MESSAGE_SIGNAL = (3.0, 5)
SEARCH_CLICK_SIGNAL = (2.0, 2)
PROVIDER_VIEW_SIGNAL = (1.0, 1)

# Categories that get their own item tag; any other category is "other".
TAGGED_CATEGORIES = ("plumbing", "electrical", "carpentry", "cleaning", "moving", "painting", "hvac")


def distinct_logs(logs: DataFrame) -> DataFrame:
    """One row per activity log id: replayed deliveries are identical copies."""
    return logs.dropDuplicates(["id"])


def activity_provider_ids(logs: DataFrame) -> DataFrame:
    """The provider id (and its text) named by each distinct log's metadata."""
    pid, ptext = provider_id_fields(F.col("metadata"))
    return distinct_logs(logs).select(
        F.col("id").alias("log_id"), pid.alias("provider_id"), ptext.alias("provider_text")
    )


def interaction_events(
    bookings: DataFrame,
    messages: DataFrame,
    logs: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Recent (user, item, rating, weight) events from the four signal sources.

    Completed bookings, messages, search clicks and provider views. Time
    filters come first so they reach the scans; log replays are removed
    after the type filter, on the reduced rows.
    """
    window = in_window("created_at", as_of, days)
    b = bookings.filter(window & (F.col("status") == "completed")).select(
        F.lit("booking").alias("source"),
        F.col("id").alias("source_id"),
        F.col("seeker_id").alias("user_id"),
        F.col("provider_id").alias("item_id"),
        F.lit(BOOKING_SIGNAL[0]).alias("rating"),
        F.lit(BOOKING_SIGNAL[1]).alias("weight"),
        "created_at",
    )
    m = messages.filter(window).select(
        F.lit("message").alias("source"),
        F.col("id").alias("source_id"),
        F.col("sender_id").alias("user_id"),
        F.col("receiver_id").alias("item_id"),
        F.lit(MESSAGE_SIGNAL[0]).alias("rating"),
        F.lit(MESSAGE_SIGNAL[1]).alias("weight"),
        "created_at",
    )
    pid, _ = provider_id_fields(F.col("metadata"))
    typ = F.col("type")
    lg = distinct_logs(logs.filter(window & typ.isin("search_click", "provider_view"))).select(
        typ.alias("source"),
        F.col("id").alias("source_id"),
        "user_id",
        pid.alias("item_id"),
        F.when(typ == "search_click", F.lit(SEARCH_CLICK_SIGNAL[0]))
        .otherwise(F.lit(PROVIDER_VIEW_SIGNAL[0]))
        .alias("rating"),
        F.when(typ == "search_click", F.lit(SEARCH_CLICK_SIGNAL[1]))
        .otherwise(F.lit(PROVIDER_VIEW_SIGNAL[1]))
        .alias("weight"),
        "created_at",
    )
    return b.unionByName(m).unionByName(lg).withColumn("weight", F.col("weight").cast("int"))


def interaction_strength(events: DataFrame) -> DataFrame:
    """One row per (user, item) with positive ids: best rating, total weight, last time.

    A hash aggregate with map-side partial aggregation, so a user behind a
    large share of all events (a crawler, say) costs one partial row per
    task rather than a hot reducer.
    """
    return (
        events.filter(
            (F.col("user_id") > 0) & (F.col("item_id") > 0)
        )
        .groupBy("user_id", "item_id")
        .agg(
            F.max("rating").alias("rating"),
            F.sum("weight").cast("bigint").alias("total_weight"),
            F.max("created_at").alias("last_interaction"),
        )
        .filter(F.col("total_weight") >= 1)
    )


def summary(df: DataFrame, trainer: str, minimum: int = 1000) -> DataFrame:
    """Interaction, user and item counts of one trainer's input, and whether it suffices."""
    return df.agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
    ).select(
        F.lit(trainer).alias("trainer"),
        "interactions",
        "users",
        "items",
        (F.col("interactions") >= minimum).alias("enough"),
    )


def hybrid_gate(bookings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                enabled_values: tuple[bool, ...] = (False, True), days: int = 7,
                minimum: int = 1000) -> DataFrame:
    """Whether hybrid ranking may run: enabled and enough bookings in the last week."""
    recent = bookings.filter(in_window("created_at", as_of, days)).agg(
        F.count(F.lit(1)).alias("recent_bookings")
    )
    out = None
    for enabled in enabled_values:
        one = recent.select(
            F.lit(enabled).alias("enabled"),
            "recent_bookings",
            (F.lit(enabled) & (F.col("recent_bookings") >= minimum)).alias("gate"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def requests_with_activity(bookings: DataFrame, logs: DataFrame) -> DataFrame:
    """Each booking with every distinct log of its seeker naming its provider.

    The provider must be named with the booking's provider id written as
    decimal text. A booking without a match gives one row with null log.
    """
    _, provider_text = provider_id_fields(F.col("metadata"))
    log_side = (
        distinct_logs(logs.filter("id is not null and user_id is not null"))
        .select(
            F.col("id").alias("log_id"),
            F.col("user_id").alias("_uid"),
            "metadata",
            provider_text.alias("provider_text"),
        )
        .filter(F.col("provider_text").isNotNull())
    )
    b = bookings.select(
        F.col("id").alias("booking_id"),
        "seeker_id",
        "provider_id",
        "status",
        "seeker_rating",
        "created_at",
        F.col("provider_id").cast("string").alias("_ptext"),
    )
    cond = (F.col("seeker_id") == F.col("_uid")) & (F.col("_ptext") == F.col("provider_text"))
    return b.join(log_side, cond, "left").drop("_uid", "_ptext", "provider_text")


def training_events(
    bookings: DataFrame,
    logs: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Recent bookings with their matching activity, plus recent provider views."""
    window = in_window("created_at", as_of, days)
    booked = requests_with_activity(bookings.filter(window), logs).select(
        F.lit("booking").alias("branch"),
        F.col("booking_id").alias("source_id"),
        "log_id",
        F.col("seeker_id").alias("user_id"),
        F.col("provider_id").alias("item_id"),
        F.col("status").alias("interaction_type"),
        F.col("seeker_rating").alias("rating"),
        F.col("created_at").alias("event_time"),
        "metadata",
    )
    pid, _ = provider_id_fields(F.col("metadata"))
    views = distinct_logs(logs.filter(window & (F.col("type") == "provider_view"))).select(
        F.lit("view").alias("branch"),
        F.col("id").alias("source_id"),
        F.col("id").alias("log_id"),
        "user_id",
        pid.alias("item_id"),
        F.lit("view").alias("interaction_type"),
        F.lit(None).cast("double").alias("rating"),
        F.col("created_at").alias("event_time"),
        "metadata",
    )
    return booked.unionByName(views)


def id_index(strength: DataFrame) -> DataFrame:
    """Dense 0-based user and item indices in order of first appearance, newest first.

    The first appearance of a user is its newest row; of an item, its newest
    row with the smallest user id. Each kind is numbered with the
    distributed dense index, so no single task sees all ids.
    """
    users = strength.groupBy("user_id").agg(F.max("last_interaction").alias("_last"))
    users = users.select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "_last", F.lit(0).cast("bigint").alias("_u")
    )
    items = strength.groupBy("item_id").agg(
        F.max_by(
            F.struct(F.col("last_interaction").alias("_last"), (-F.col("user_id")).alias("_nu")),
            F.struct(F.col("last_interaction"), -F.col("user_id")),
        ).alias("_first")
    )
    items = items.select(
        F.lit("item").alias("kind"),
        F.col("item_id").alias("id"),
        F.col("_first._last").alias("_last"),
        (-F.col("_first._nu")).alias("_u"),
    )
    order = [F.col("_last").desc(), F.col("_u").asc(), F.col("id").asc()]
    u = dense_index(users, order, "idx").select("kind", "id", "idx")
    i = dense_index(items, order, "idx").select("kind", "id", "idx")
    return u.unionByName(i).withColumn("idx", F.col("idx").cast("int"))


def interaction_weight() -> Column:
    """How strongly a pair counts in weighted training: rating times log(1 + total weight)."""
    return F.col("rating") * F.log1p(F.col("total_weight").cast("double"))


def interaction_matrix(strength: DataFrame, index: DataFrame, weighted: bool = False) -> DataFrame:
    """Sparse entries (user_idx, item_idx, value 1, weight) of the interactions."""
    users = index.filter(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), F.col("idx").alias("user_idx")
    )
    items = index.filter(F.col("kind") == "item").select(
        F.col("id").alias("item_id"), F.col("idx").alias("item_idx")
    )
    weight: Column = interaction_weight() if weighted else F.lit(1.0)
    return (
        strength.join(users, "user_id").join(items, "item_id").select(
            "user_idx", "item_idx", F.lit(1.0).alias("value"), weight.alias("weight")
        )
    )


def item_features(items: DataFrame, providers: DataFrame, services: DataFrame,
                  bookings: DataFrame) -> DataFrame:
    """Profile and booking features of interaction items that have a profile.

    ``items`` has an ``item_id`` column; statistics cover all the item's
    services, active or not.
    """
    ids = items.select(F.col("item_id").alias("id")).distinct()
    prov = providers.join(ids, "id", "left_semi")
    rollup = service_rollup(services, bookings, active_only=False)
    return prov.select(
        F.col("id").alias("item_id"),
        "category",
        F.coalesce("employee_count", F.lit(0)).cast("int").alias("employee_count"),
        F.when(F.col("is_approved") == F.lit(True), 1).otherwise(0).alias("is_approved"),
        F.when(has_certificates_array(F.col("certificates")), 1).otherwise(0).alias(
            "has_certificates"
        ),
    ).join(rollup.withColumnRenamed("provider_id", "item_id"), "item_id", "left").select(
        "item_id",
        "category",
        "employee_count",
        "is_approved",
        "has_certificates",
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n"))
        .otherwise(F.lit(0.0))
        .alias("avg_rating"),
        F.coalesce("service_count", F.lit(0)).cast("bigint").alias("service_count"),
        F.coalesce("request_count", F.lit(0)).cast("bigint").alias("booking_count"),
    )


def item_tags(features: DataFrame) -> DataFrame:
    """A category tag and threshold tags per item, sorted."""
    low = F.lower(F.col("category"))
    category_tag = F.when(
        low.isin(*TAGGED_CATEGORIES), F.concat(F.lit("category_"), low)
    ).otherwise(F.lit("category_other"))
    tags = F.array_compact(
        F.array(
            category_tag,
            F.when(F.col("is_approved") == 1, F.lit("is_approved")),
            F.when(F.col("has_certificates") == 1, F.lit("has_certificates")),
            F.when(F.col("employee_count") > 5, F.lit("high_employee_count")),
            F.when(F.col("avg_rating") > 4.0, F.lit("high_rating")),
            F.when(F.col("service_count") > 3, F.lit("active_provider")),
            F.when(F.col("booking_count") > 10, F.lit("established")),
        )
    )
    return features.select("item_id", F.array_sort(tags).alias("tags"))


def item_tags_basic(items: DataFrame, providers: DataFrame) -> DataFrame:
    """Category, certificate and approval tags of each item; unknown items get none."""
    ids = items.filter(F.col("item_id").isNotNull()).select("item_id").distinct()
    prov = providers.select(
        F.col("id").alias("item_id"),
        F.array(
            F.concat(F.lit("category:"), F.coalesce(F.col("category"), F.lit("None"))),
            F.concat(
                F.lit("has_certificates:"),
                F.when(has_certificates_array(F.col("certificates")), "1").otherwise("0"),
            ),
            F.concat(
                F.lit("is_approved:"),
                F.when(F.col("is_approved") == F.lit(True), "1").otherwise("0"),
            ),
        ).alias("_tags"),
    )
    return ids.join(prov, "item_id", "left").select(
        "item_id", F.coalesce("_tags", F.array().cast("array<string>")).alias("tags")
    )


def item_feature_matrix(index: DataFrame, tags: DataFrame) -> DataFrame:
    """Rows (item_idx, feature, weight): identity feature plus tags, weights summing to 1."""
    items = index.filter(F.col("kind") == "item").select(
        F.col("id").alias("item_id"), F.col("idx").alias("item_idx")
    )
    with_tags = items.join(tags, "item_id", "left").withColumn(
        "tags", F.coalesce("tags", F.array().cast("array<string>"))
    )
    feats = F.concat(
        F.array(F.concat(F.lit("item:"), F.col("item_id").cast("string"))), F.col("tags")
    )
    return with_tags.select(
        "item_idx",
        F.explode(F.array_distinct(feats)).alias("feature"),
        (F.lit(1.0) / (F.lit(1.0) + F.size(F.array_distinct("tags")))).alias("weight"),
    )


def split_interactions(pairs: DataFrame, test_share: float = 0.2, seed: int = 42,
                       modes: tuple[str, ...] = ("user", "pair")) -> DataFrame:
    """Mark pairs as test or training by a seeded hash of the user or of the pair.

    The assignment depends only on seed, mode and key, never on data order
    or partitioning, and ids are kept as they are.
    """
    scale = 1_000_000
    cut = int(round(test_share * scale))
    out = None
    for mode in modes:
        key = [F.col("user_id")] if mode == "user" else [F.col("user_id"), F.col("item_id")]
        bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit(mode), *key), F.lit(scale))
        one = pairs.select("user_id", "item_id", F.lit(mode).alias("mode"), (bucket < cut).alias("in_test"))
        out = one if out is None else out.unionByName(one)
    return out
