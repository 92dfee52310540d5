"""Clustering, importance sampling and personal data against brute-force versions.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from localmatch.llm import jobs
from localmatch.llm.centroids import cluster_vectors, nearest_centroids
from localmatch.llm.importance import resample
from localmatch.llm.personal_data import CARD, EMAIL, IP, KINDS, PHONE, find_personal_data, strict_spans


def saved(spark, folder, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("count,dims", [(1, 3), (16, 64), (40, 2)])
def test_threshold_walk_finds_the_nearest_centroid(count, dims):
    rng = np.random.default_rng(count)
    centroids = rng.integers(-5, 6, (count, dims))
    cells = rng.integers(-8, 9, (300, dims))
    distance = ((cells[:, None] - centroids) ** 2).sum(axis=2)
    number, best = nearest_centroids(cells, centroids)
    assert (number == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def expected_clusters(rows, clusters=16, rounds=3):
    def usable(v):
        return v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)

    kept = [(i, tuple(math.floor(64 * x) for x in v)) for i, v in rows if usable(v)]
    digest = lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=digest)[:clusters]]
    measure = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for _, v in kept if measure(v)[1] == k] for k in range(len(centroids))]
        centroids = [
            tuple(sum(x) // len(own) for x in zip(*own)) if own else c for own, c in zip(members, centroids)
        ]
    found = {i: measure(v) for i, v in kept}
    inertia = Counter()
    for distance, k in found.values():
        inertia[k] += distance
    texts = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {
        (i, k, distance, inertia[k], sum(inertia.values()), texts[k]) for i, (distance, k) in found.items()
    }


def test_clusters(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(150, 64)) + rng.integers(0, 4, (150, 1)))]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    rows += [(1000 + i, rows[0][1]) for i in range(20)]  # copies
    rows += [(2000, None), (2001, []), (2002, [0.0] * 64), (2003, [None] + [1.0] * 63)]
    rows += [(2004, [math.nan] * 64), (2005, [math.inf] + [0.0] * 63), (2006, [1.0] * 63)]
    folder = saved(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>"))
    assert set(map(tuple, jobs.centroid_clusters_job(spark, folder).collect())) == expected_clusters(rows)


def test_clusters_of_few_rows_and_none(spark):
    schema = "id long, vector array<double>, cluster string"
    rows = [(1, [0.0, 1.0], "a"), (1, [0.0, 1.0], "a"), (None, [5.0, 5.0], "b"), (2, [1e9, 0.0], "c")]
    found = cluster_vectors(spark.createDataFrame(rows, schema), "id", "vector", dims=2)
    assert sorted(r.distance for r in found.assigned.collect())[:2] == [0, 0]
    assert found.assigned.count() == 3
    none = cluster_vectors(spark.createDataFrame([], schema), "id", "vector", dims=2)
    assert none.assigned.count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def grams(text, longest):
    words = WORD.findall(lower(text))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected_sample(docs, target, longest=1):
    bucket = lambda g: crc32(g.encode()) % 10000
    s = Counter(bucket(g) for _, t in docs for g in grams(t, longest))
    t = Counter(bucket(g) for _, x in target for g in grams(x, longest))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out, enough = {}, []
    for i, text in docs:
        features = grams(text, longest)
        weight = sum(gain(bucket(g)) for g in features)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(features), weight, score, None]
        if len(WORD.findall(lower(text))) >= 20:
            enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(enough)[: 10 * len(enough) // 100], 1):
        out[i][3] = rank
    return {(i, *v) for i, v in out.items()}


def made_up_corpus():
    rng = np.random.default_rng(8)
    words = ["Alpha", "béta", "x1", "ÄB", "q", "日本", "zz-top", "it's", "a_b", "\x85c", "~", "{k}"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " ,.\n"), (203, docs[5][1]), (204, "w" * 70_000 + " v" * 40)]
    return docs, [(1, "alpha béta " * 20), (2, None)]


def test_importance_sample(spark, tmp_path):
    docs, target = made_up_corpus()
    folder = saved(
        spark, tmp_path, documents=(docs, "doc_id long, text string"), benchmark=(target, "item_id long, text string")
    )
    found = jobs.importance_sample_job(spark, folder).collect()
    assert {tuple(r) for r in found} == expected_sample(docs, target)


def test_importance_sample_of_word_runs_and_empty_tables(spark):
    docs, target = made_up_corpus()
    schema = "doc_id long, text string, weight string, place int"
    table = lambda rows: spark.createDataFrame([(*r, "extra", 1) for r in rows], schema)
    found = resample(table(docs), table(target), longest=3).drop("n_words")
    assert {tuple(r) for r in found.collect()} == expected_sample(docs, target, longest=3)
    assert resample(table([]), table(target)).count() == 0
    odd = resample(table([(None, "a " * 30), *[(7, "a " * 30)] * 30]), table([])).collect()
    assert len(odd) == 31 and sorted(r.rank for r in odd if r.rank) == [1, 2, 3]


def plain_strict(text):
    """The strict rules, one regular expression each."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = {
        EMAIL: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        IP: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        CARD: (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        PHONE: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted(
        (m.start(), kind, m.end()) for kind, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)
    )


def test_strict_spans_equal_the_plain_patterns():
    rng = np.random.default_rng(1)
    parts = [*"0123456789", "4111 1111 1111 1111", "+1 (202) 555-0142", "10.0.0.255", "a.b@c.example", *"@.+-_() é~"]
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(0, 25)))
        assert strict_spans(text) == plain_strict(text), text


def test_personal_data(spark, tmp_path):
    email, phone, card, ip = "ann.9@mail.example.com", "+1 (202) 555-0142", "4111111111111111", "203.0.113.9"
    docs = [(i, f"é one {email} two {phone} three {card} four {ip} five") for i in range(40)]
    docs += [(i, "number 2353820953013749 is no card, 1.2.3 no address") for i in range(40, 60)]
    docs += [(100, f"call {phone} {card} {card}"), (101, None), (102, ""), (103, "9" * 100_000)]
    folder = saved(spark, tmp_path, documents=(docs, "doc_id long, text string"))
    found = {r.doc_id: r for r in jobs.personal_data_job(spark, folder).collect()}
    assert len(found) == len(docs)
    for i, text in docs:
        plain = plain_strict(text or "") if i != 103 else []  # the plain patterns take quadratic time there
        strict = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in plain)
        assert found[i].base_sha256 == hashlib.sha256(strict.encode()).hexdigest()
        # What stands alone is found by the strict patterns, what adjoins another number by the classifier.
        assert found[i].spans == ("phone:5:22,card:23:39,card:40:56" if i == 100 else strict)
    assert tuple(found[0])[1:5] == (1, 1, 1, 1) and tuple(found[100])[1:5] == (0, 0, 0, 0)


def test_personal_data_of_odd_tables(spark):
    schema = "doc_id long, text string, base string, id int"
    assert find_personal_data(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a@b.example", "x", 1), (7, "a@b.example", "x", 1), (7, "a@b.example", "x", 1)]
    found = find_personal_data(spark.createDataFrame(rows, schema)).collect()
    assert [len(r.spans) for r in found] == [1, 1, 1]
