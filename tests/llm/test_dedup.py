"""Dedup operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from localmatch.llm.ngram_join import least_differences, parity_sketches, similar_documents
from localmatch.llm.phrase_dedup import remove_repeated_bytes
from localmatch.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_texts() -> list[tuple[int, str | None]]:
    """Texts that share passages, with copies, a periodic one, blanks and nulls."""
    rng = random.Random(5)
    common = [rng.choice(["a", "b", "é", "cc\n", "d\t ", "\0"]) for _ in range(300)]
    docs: list[tuple[int, str | None]] = [(1, None), (2, ""), (4, " \n"), (5, "q " * 150)]
    for i in range(40):
        at, own = rng.randrange(200), [rng.choice(["x", "yy", "ü"]) for _ in range(30)]
        words = own[: rng.randrange(30)] + common[at : at + rng.randrange(100)] + own
        docs.append((10 + 3 * i, " ".join(words)))
    return docs + [(11, docs[5][1]), (900, docs[5][1]), (901, docs[9][1])]


def as_table(spark, docs):
    """With extra columns whose names the operators use inside."""
    rows = [(d, t, "extra", 1.5) for d, t in docs]
    return spark.createDataFrame(rows, "doc_id long, text string, doc string, spans double").repartition(3)


def test_covers_hold_every_difference():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [50, 12, 1])
def test_passages(spark, window):
    docs = shared_texts()
    words = {d: WORD.findall(t or "") for d, t in docs}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i : i + window]), d)
    expected = {}
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < d:
                gone.update(range(i, i + window))
        expected[d] = (len(own), len(gone), [w for i, w in enumerate(own) if i not in gone])
    found = remove_repeated_passages(as_table(spark, docs), window=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text)) for r in found} == expected


@pytest.mark.parametrize(
    "length,gram,block_phrases", [(100, 24, 40_000), (100, 24, 3), (30, 8, 20), (30, 24, 40), (24, 24, 9)]
)
def test_byte_stretches(spark, length, gram, block_phrases):
    docs = shared_texts()
    seen: set[bytes] = set()
    expected = {}
    for d, text in sorted(docs, key=lambda row: row[0]):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i : i + length])
        spans = sum(i - 1 not in gone for i in gone)
        expected[d] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    table = as_table(spark, docs)
    found = remove_repeated_bytes(table, length=length, gram=gram, block_phrases=block_phrases).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def ngrams(text: str | None) -> set[tuple]:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def test_sketches_bound_differences():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [pool[at : at + n] for at, n in [(0, 0), (0, 1), (0, 60), (3, 60), (0, 70), (9, 2500), (0, 2990)]]
    sketches, starts = parity_sketches(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])))
    cut = [sketches[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    found = least_differences(cut, cut)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert found[i, j] <= len(np.setxor1d(a, b))
    assert found[2, 3] >= 4 and found[5, 6] > 300


@pytest.mark.parametrize("block,percent", [(512, 85), (7, 85), (512, 80)])
def test_components(spark, monkeypatch, block, percent):
    monkeypatch.setattr("localmatch.llm.ngram_join.BLOCK_SETS", block)
    rng = random.Random(3)
    vocabulary = [chr(97 + i) + chr(97 + j) for i in range(20) for j in range(20)]
    docs: list[tuple[int, str | None]] = [(5000, None), (5001, ""), (5002, " \n")]
    for size in [1, 2, 4, 8, 9, 10, 12, 15, 20, 30, 50, 90, 150, 400] * 2:
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(rng.choice([2, 5, 12])):
            words = list(base)
            for _ in range(rng.randrange(max(2, size // 25 + 1))):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            text = " ".join(words)
            docs.append((3 * len(docs), text.upper() if rng.random() < 0.1 else text))
    sets = [(d, ngrams(t)) for d, t in docs]
    label = {d: d for d, _ in docs}
    for d, a in sets:
        for e, b in sets:
            if a and b and label[d] != label[e] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[d], label[e]))
                label = {k: low if v == high else v for k, v in label.items()}
    found = similar_documents(as_table(spark, docs), percent=percent).collect()
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in found} == {
        d: (len(s), label[d]) for d, s in sets
    }


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0
    assert similar_documents(empty).count() == 0
