"""The factor model on stored tables and on made-up interactions, and what is ranked with it."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from localmatch.jobs import training as jobs
from localmatch.operators import interactions as ia
from localmatch.sources.store import VersionedTable
from localmatch.sources.tables import Tables


@pytest.fixture
def store(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "models"))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_the_daily_model_beats_popularity_and_keeps_its_index(spark, tables, store):
    row = jobs.train_hybrid_model(tables, store).first()
    data = jobs.hybrid_experiment(tables, jobs.recent_strength(tables))
    assert row.trained and row.precision > 1.2 * data.popularity
    for kind in ("user", "item"):
        stored = store.read(f"{kind}_index").select("id", "idx")
        assert set(stored.collect()) == set(data.index.filter(F.col("kind") == kind).select("id", "idx").collect())
    factors = store.read("factors")
    assert factors.count() == data.index.count()
    assert factors.filter(F.exists("factors", lambda x: x.isNull() | F.isnan(x)) | (F.size("factors") != 64)).isEmpty()


def test_small_tables_suffice_to_beat_popularity(spark, sf0001):
    t = Tables(spark, sf0001)
    data = jobs.hybrid_experiment(t, jobs.recent_strength(t))
    assert data.precision(data.train()) > data.popularity


def test_nothing_is_saved_without_enough_data(tables, store):
    assert jobs.compare_weighted_training(tables, store, minimum=10**9).count() == 0
    assert jobs.suggest_providers(tables, store, minimum=10**9).count() == 0
    assert store.latest() is None


def test_suggestions_are_the_best_new_items(spark, tables, store):
    found = jobs.suggest_providers(tables, store).toPandas()
    model = store.read("factors").toPandas()
    strength = jobs.recent_strength(tables).select("user_id", "item_id").toPandas()
    eligible = set(tables.provider_profiles.filter(
        "is_active and status = 'active' and latitude is not null and longitude is not null"
    ).toPandas()["id"])
    items = model[(model.kind == "item") & model.id.isin(eligible)].sort_values("id")
    vectors = np.vstack(items.factors).astype(float)
    known = strength.groupby("user_id").item_id.apply(set)
    users = model[model.kind == "user"].set_index("id").factors
    assert set(found.user_id) == set(users.index)
    for user in [7, *users.index[:40]]:
        scored = zip(np.round(vectors @ np.asarray(users[user], float), 12), items.id, strict=True)
        best = sorted((-s, i) for s, i in scored if i not in known[user])[:10]
        own = found[found.user_id == user].sort_values("rank")
        assert own.provider_id.tolist() == [i for _, i in best]


def test_later_events_change_no_past_view(spark, tables):
    cutoff = dt.datetime(2026, 10, 1)
    past = tables.known_at(cutoff)
    for name in ("service_requests", "messages", "activity_logs"):
        newest = past.get(name).agg(F.max("created_at")).first()[0]
        assert newest <= cutoff < tables.get(name).agg(F.max("created_at")).first()[0]
    strength = ia.interaction_strength(
        ia.interaction_events(past.service_requests, past.messages, past.activity_logs, cutoff)
    )
    assert not strength.isEmpty()
