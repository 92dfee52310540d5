"""Jobs over factor models and service text similarity."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from localmatch.jobs.interactions import strength
from localmatch.operators import factors as fm
from localmatch.operators import interactions as ia
from localmatch.operators import text
from localmatch.operators.requests import valid_requests
from localmatch.plans import hybrid
from localmatch.plans.content import recommend_content
from localmatch.sources.store import VersionedTable, new_run_dir
from localmatch.sources.tables import Tables

MIN_MODEL_USERS = 10


def standin(t: Tables) -> DataFrame:
    return fm.standin_model(t.embeddings, t.users, t.provider_profiles)


def predict_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in model scores of the interaction pairs it knows."""
    t = Tables(spark, tables_dir)
    return fm.predict_scores(standin(t), strength(t).select("user_id", "item_id"))


def precision_at_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each user's top ten stand-in scores are among its interactions."""
    t = Tables(spark, tables_dir)
    return fm.precision_at_k(standin(t), strength(t), k=10)


def candidate_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid candidate pairs with approval and mean rating from the feature snapshot."""
    t = Tables(spark, tables_dir)
    req = valid_requests(t.search_requests).select("request_id", "lat", "lng", "radius")
    cands = hybrid.hybrid_candidates(req, t.provider_profiles, t.services, t.service_requests)
    return cands.select("request_id", "provider_id", "distance_km", "is_approved", "avg_rating")


def recommend_hybrid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid pages for every valid request, scored with the stand-in model."""
    t = Tables(spark, tables_dir)
    return hybrid.recommend_hybrid(valid_requests(t.search_requests), t.provider_profiles,
                                   t.services, t.service_requests, standin(t))


def route_and_rank(t: Tables, requests: DataFrame, model: DataFrame | None,
                   as_of: dt.datetime = ia.DEFAULT_AS_OF, enabled: bool = False,
                   provider_side: DataFrame | None = None,
                   gate_minimum: int = 1000) -> DataFrame:
    """Hybrid pages for requests that may use the model, content pages for the rest.

    The routing decision is two scalars (the gate and the number of model
    users), so it is taken once on the driver and the requests are split by
    a plain filter.
    """
    use_hybrid = False
    if enabled and model is not None:
        gate = ia.hybrid_gate(t.service_requests, as_of, (True,), minimum=gate_minimum).first()["gate"]
        n_users = model.filter(F.col("kind") == "user").count()
        use_hybrid = bool(gate) and n_users >= MIN_MODEL_USERS
    if not use_hybrid:
        content = recommend_content(requests, t.provider_profiles, t.services, t.service_requests,
                                    t.service_categories, provider_side=provider_side)
        return hybrid.combine(content, None)
    with_user = F.col("user_id").isNotNull()
    content = recommend_content(requests.filter(~with_user), t.provider_profiles, t.services,
                                t.service_requests, t.service_categories,
                                provider_side=provider_side)
    hyb = hybrid.recommend_hybrid(requests.filter(with_user), t.provider_profiles, t.services,
                                  t.service_requests, model)
    return hybrid.combine(content, hyb)


def recommend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request routed to hybrid or content ranking (hybrid disabled by default)."""
    t = Tables(spark, tables_dir)
    return route_and_rank(t, valid_requests(t.search_requests), standin(t))


def service_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every active service."""
    t = Tables(spark, tables_dir)
    return text.service_corpus(t.services, t.service_categories)


def service_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights of every active service's terms."""
    t = Tables(spark, tables_dir)
    vectors, _ = text.service_vectors(text.service_corpus(t.services, t.service_categories))
    return vectors


def similar_services_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most text-similar other services of every active service."""
    t = Tables(spark, tables_dir)
    vectors, vocab = text.service_vectors(text.service_corpus(t.services, t.service_categories))
    return text.similar_services(vectors, vocab)


def refresh_service_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit service vectors and publish them with their vocabulary as a new version."""
    t = Tables(spark, tables_dir)
    vectors, vocab = text.service_vectors(text.service_corpus(t.services, t.service_categories))
    store = VersionedTable(spark, os.path.join(new_run_dir(spark, "service_vectors"), "store"))
    version, data_dir = store.begin()
    vectors.write.parquet(os.path.join(data_dir, "vectors"))
    vocab.write.parquet(os.path.join(data_dir, "vocabulary"))
    store.publish(version, data_dir, kind="service_vectors")
    return store.read("vocabulary").select("term", "df", "idf")


def similar_providers(t: Tables, model: DataFrame, k: int = 10) -> DataFrame:
    """Model neighbours for providers with vectors; text neighbours for the rest."""
    by_model = fm.similar_by_model(model, k).select(
        F.col("left_id").alias("provider_id"),
        F.col("right_id").alias("similar_provider_id"),
        F.col("score").alias("similarity"),
        F.lit("model").alias("source"),
    )
    modelled = model.filter(F.col("kind") == "item").select(F.col("id").alias("provider_id"))
    without = t.provider_profiles.select(F.col("id").alias("provider_id")).join(
        modelled, "provider_id", "left_anti"
    )
    vectors, vocab = text.service_vectors(text.service_corpus(t.services, t.service_categories))
    owner = t.services.select(F.col("id").alias("service_id"), "provider_id")
    sims = text.similar_services(vectors, vocab, wanted=owner.join(without, "provider_id", "left_semi"))
    other = t.services.select(F.col("id").alias("similar_service_id"),
                              F.col("provider_id").alias("similar_provider_id"))
    by_text = (
        sims.join(owner, "service_id")
        .join(without, "provider_id", "left_semi")
        .join(other, "similar_service_id")
        .filter(F.col("similar_provider_id").isNotNull()
                & (F.col("similar_provider_id") != F.col("provider_id")))
        .groupBy("provider_id", "similar_provider_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("source", F.lit("text"))
    )
    both = by_model.unionByName(by_text)
    w = Window.partitionBy("provider_id").orderBy(F.col("similarity").desc(),
                                                  F.col("similar_provider_id").asc())
    return both.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k
    ).select("provider_id", "rank", "similar_provider_id", "similarity", "source")


def similar_providers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar other providers of every provider."""
    t = Tables(spark, tables_dir)
    return similar_providers(t, standin(t))
