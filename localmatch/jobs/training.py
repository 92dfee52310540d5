"""Training jobs: the daily hybrid model, the second trainer, and what is ranked with them."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localmatch.operators import factors as fm
from localmatch.operators import interactions as ia
from localmatch.operators.loading import DEFAULT_AS_OF
from localmatch.operators.providers import eligible_providers
from localmatch.operators.requests import valid_requests
from localmatch.operators.training import TrainParams, after_epochs, train_factor_model
from localmatch.plans import evaluation, hybrid
from localmatch.plans import maintenance as mt
from localmatch.plans.content import recommend_content
from localmatch.sources.store import VersionedTable, new_run_dir
from localmatch.sources.tables import Tables

HYBRID_RESULT = (
    "trained boolean, version bigint, users bigint, items bigint, interactions bigint, precision double"
)


@dataclass
class Experiment:
    """A split of interactions into training and held-out pairs, to compare trainings on.

    ``pairs`` has ``user_id``, ``item_id`` and ``weight``, one row a pair. ``index`` maps both
    ids to dense indices; ``features`` describes the items.
    """

    pairs: DataFrame
    index: DataFrame
    features: DataFrame
    seed: int = 42

    def __post_init__(self):
        split = ia.split_interactions(
            self.pairs.select("user_id", "item_id"), seed=self.seed, modes=("pair",)
        )
        self.pairs = self.pairs.join(split.drop("mode"), ["user_id", "item_id"]).checkpoint(eager=True)

    @property
    def train_pairs(self) -> DataFrame:
        return self.pairs.filter(~F.col("in_test"))

    @property
    def test_pairs(self) -> DataFrame:
        return self.pairs.filter("in_test")

    def train(self, params: TrainParams = TrainParams(), weighted: bool = False) -> DataFrame:
        """A model of the training pairs, all alike or by their weights."""
        ids = lambda kind: self.index.filter(F.col("kind") == kind).select(
            F.col("id").alias(f"{kind}_id"), F.col("idx").alias(f"{kind}_idx")
        )
        matrix = self.train_pairs.join(ids("user"), "user_id").join(ids("item"), "item_id")
        matrix = matrix.select("user_idx", "item_idx", "weight" if weighted else F.lit(1.0).alias("weight"))
        model = train_factor_model(matrix, self.index, self.features, params)
        return model.checkpoint(eager=True)

    def precision(self, model: DataFrame) -> float:
        """Held-out precision@10."""
        return float(fm.precision_at_k(model, self.test_pairs, k=10).first()["precision"])

    @cached_property
    def popularity(self) -> float:
        """Held-out precision@10 of ranking items by distinct training users."""
        items = self.index.filter("kind = 'item'").select(F.col("id").alias("item_id"))
        found = fm.popularity_precision_at_k(self.train_pairs, self.test_pairs, items)
        return float(found.first()["precision"])


def hybrid_experiment(t: Tables, strength: DataFrame) -> Experiment:
    """The daily trainer's data: interactions with weights, and tagged items."""
    index = ia.id_index(strength).checkpoint(eager=True)
    tags = ia.item_tags(
        ia.item_features(strength, t.provider_profiles, t.services, t.service_requests)
    )
    features = ia.item_feature_matrix(index, tags).checkpoint(eager=True)
    weight = ia.interaction_weight().alias("weight")
    return Experiment(strength.select("user_id", "item_id", weight), index, features)


def recent_strength(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    events = ia.interaction_events(t.service_requests, t.messages, t.activity_logs, as_of)
    return ia.interaction_strength(events).checkpoint(eager=True)


def train_factor_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and item factors trained on the interactions with item tags."""
    t = Tables(spark, tables_dir)
    return hybrid_experiment(t, recent_strength(t)).train()


def training_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out precision at every fifth epoch of a training run, with the best so far.

    The solver is deterministic, so the state after some epochs is that of a run
    which ends there.
    """
    t = Tables(spark, tables_dir)
    data = hybrid_experiment(t, recent_strength(t))
    params = TrainParams()
    rows, best = [], 0.0
    for stage in after_epochs(params):
        precision = data.precision(data.train(stage))
        best = max(best, precision)
        rows.append(
            (stage.epochs, precision, best, params.components, params.learning_rate, params.epochs)
        )
    return spark.createDataFrame(
        rows,
        "epoch int, precision double, best_so_far double, components int, learning_rate double, "
        "epochs_total int",
    )


def publish(store: VersionedTable, data: Experiment, model: DataFrame, params: TrainParams, **figures) -> int:
    """Save a trained model with the index and item features of its training."""
    items = data.index.filter("kind = 'item'").select(
        F.col("idx").alias("item_idx"), F.col("id").alias("item_id")
    )
    features = data.features.join(items, "item_idx").select("item_id", "feature", "weight")
    return mt.save_model(store, model, features, asdict(params) | figures, data.index)


def _model_store(spark: SparkSession, name: str) -> VersionedTable:
    return VersionedTable(spark, os.path.join(new_run_dir(spark, name), "models"))


def train_hybrid_model(t: Tables, store: VersionedTable, params: TrainParams = TrainParams(),
                       minimum: int = 1000, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily job: train and publish a version when there is enough data."""
    strength = recent_strength(t, as_of)
    summary = ia.summary(strength, "hybrid", minimum).first()
    counts = (summary["users"], summary["items"], summary["interactions"])
    if not summary["enough"]:
        return t.spark.createDataFrame([(False, None, *counts, None)], HYBRID_RESULT)
    data = hybrid_experiment(t, strength)
    model = data.train(params)
    precision = data.precision(model)
    version = publish(store, data, model, params, precision=precision)
    return t.spark.createDataFrame([(True, version, *counts, precision)], HYBRID_RESULT)


def train_hybrid_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the hybrid model on the last 30 days and publish it as a new version."""
    return train_hybrid_model(Tables(spark, tables_dir), _model_store(spark, "hybrid_model"))


def train_and_evaluate_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second trainer: booking and view events with basic tags, split, train, evaluate."""
    t = Tables(spark, tables_dir)
    events = ia.training_events(t.service_requests, t.activity_logs).checkpoint(eager=True)
    summary = ia.summary(events, "training").first()
    counts = (summary["users"], summary["items"], summary["interactions"])
    schema = "trained boolean, users bigint, items bigint, interactions bigint, precision double"
    if not summary["enough"]:
        return spark.createDataFrame([(False, *counts, None)], schema)
    pairs = events.dropna(subset=["user_id", "item_id"]).groupBy("user_id", "item_id")
    pairs = pairs.agg(F.max("event_time").alias("last_interaction"), F.lit(1.0).alias("weight"))
    index = ia.id_index(pairs).checkpoint(eager=True)
    features = ia.item_feature_matrix(index, ia.item_tags_basic(events, t.provider_profiles))
    data = Experiment(pairs.drop("last_interaction"), index, features.checkpoint(eager=True))
    model = data.train()
    precision = data.precision(model)
    publish(_model_store(spark, "second_model"), data, model, TrainParams(), precision=precision)
    return spark.createDataFrame([(True, *counts, precision)], schema)


def compare_weighted_training(t: Tables, store: VersionedTable, params: TrainParams = TrainParams(),
                              minimum: int = 1000) -> DataFrame:
    """Train with equal and with weighted pairs, and publish what ranks held-out pairs better.

    Both trainings share the split, the parameters and the item features. On a tie the
    unweighted model is published. Without enough data there are no rows and nothing is saved.
    """
    schema = "weighted boolean, precision double, popularity double, published boolean"
    strength = recent_strength(t)
    if not ia.summary(strength, "hybrid", minimum).first()["enough"]:
        return t.spark.createDataFrame([], schema)
    data = hybrid_experiment(t, strength)
    models = {weighted: data.train(params, weighted) for weighted in (False, True)}
    precision = {weighted: data.precision(model) for weighted, model in models.items()}
    better = precision[True] > precision[False]
    publish(store, data, models[better], params, weighted=better, precision=precision[better])
    rows = [(w, precision[w], data.popularity, w == better) for w in models]
    return t.spark.createDataFrame(rows, schema)


def compare_weighted_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether interaction strength as weights makes a better model; the better one is published."""
    return compare_weighted_training(Tables(spark, tables_dir), _model_store(spark, "compared_models"))


def suggest_providers(t: Tables, store: VersionedTable, k: int = 10, minimum: int = 1000) -> DataFrame:
    """Each user's ``k`` best eligible providers among the items it has no interaction with.

    The model is trained on all recent interactions, weighted by their strength,
    and published. Ties go to the smaller provider id. Without enough data there are
    no rows and nothing is saved.
    """
    strength = recent_strength(t)
    if not ia.summary(strength, "hybrid", minimum).first()["enough"]:
        schema = "user_id bigint, rank int, provider_id bigint, score double"
        return t.spark.createDataFrame([], schema)
    index = ia.id_index(strength).checkpoint(eager=True)
    matrix = ia.interaction_matrix(strength, index, weighted=True)
    params = replace(TrainParams(), components=16, tag_weight=0.0)
    model = train_factor_model(matrix, index, matrix.limit(0), params).checkpoint(eager=True)
    mt.save_model(store, model, params=asdict(params), index=index)
    users = index.filter("kind = 'user'").select(F.col("id").alias("user_id"))
    eligible = eligible_providers(t.provider_profiles).select(F.col("id").alias("item_id"))
    best = fm.top_items_per_user(model, users, k, eligible, known=strength)
    return best.select("user_id", "rank", F.col("item_id").alias("provider_id"), "score")


def suggest_providers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new providers for every user, without a search."""
    return suggest_providers(Tables(spark, tables_dir), _model_store(spark, "taste_model"))


def recommend_hybrid_trained_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid pages scored with the latest published trained model."""
    t = Tables(spark, tables_dir)
    store = _model_store(spark, "hybrid_model")
    train_hybrid_model(t, store)
    model = mt.load_model(store)
    if model is None:
        raise RuntimeError("no complete model version to rank with")
    return hybrid.recommend_hybrid(valid_requests(t.search_requests), t.provider_profiles,
                                   t.services, t.service_requests, model.drop("version"))


def backtest_rankings(t: Tables, store: VersionedTable, cutoff: dt.datetime, k: int = 10,
                      minimum: int = 1000) -> DataFrame:
    """How well both rankings, made with what was known at ``cutoff``, foresee later bookings.

    Evaluated are valid requests after the cutoff whose user booked afterwards. One
    row; the hybrid columns are null if there was too little data to train at the cutoff.
    """
    past = t.known_at(cutoff)
    requests = valid_requests(t.search_requests).withColumns({"limit": F.lit(k), "offset": F.lit(0)})
    later = evaluation.later_bookings(requests, t.service_requests, cutoff).checkpoint(eager=True)
    requests = requests.join(later.select("request_id").distinct(), "request_id").checkpoint(eager=True)
    content = recommend_content(requests, past.provider_profiles, past.services,
                                past.service_requests, past.service_categories)
    out = evaluation.page_quality(content, later, k, "content")
    train_hybrid_model(past, store, minimum=minimum, as_of=cutoff)
    model = mt.load_model(store)
    if model is None:
        none = F.lit(None).cast("double")
        return out.withColumns({"hybrid_precision": none, "hybrid_ndcg": none})
    pages = hybrid.recommend_hybrid(requests, past.provider_profiles, past.services,
                                    past.service_requests, model.drop("version"))
    return out.join(evaluation.page_quality(pages, later, k, "hybrid").drop("requests"))


def backtest_rankings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and rank-weighted gain of both rankings on bookings after October 1st."""
    cutoff = dt.datetime(2026, 10, 1)
    return backtest_rankings(Tables(spark, tables_dir), _model_store(spark, "backtest"), cutoff)
