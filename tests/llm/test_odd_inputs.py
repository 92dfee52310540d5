"""Corpus jobs and the pipeline on unusual rows and on empty tables. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from localmatch.llm import jobs
from localmatch.llm.decontaminate import find_contamination
from localmatch.llm.encoding import TextEncoder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}


@pytest.fixture
def tables(spark, tmp_path):
    def write(**rows):
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def document(i, text, lang="en"):
    return (i, text, lang, "web", None if text is None else len(text))


def test_empty_tables_give_empty_results(spark, tables):
    folder = tables()
    for job in (jobs.nearest_neighbours_job, jobs.token_blocks_job, jobs.url_filter_job, jobs.language_id_job,
                jobs.decontamination_job, jobs.packing_job, corpus_pipeline.run):
        assert job(spark, folder).isEmpty(), job.__name__


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_forgotten_words_are_encoded_alike(name):
    rng = random.Random(3)
    parts = ["Straße", "the", "ΑΒΣ", "ß,", "don't", "İX", "é́", "日本", "a1", "--", "\0", "\t", "ŉ", "<|endoftext|>", "x" * 300]
    texts = ["".join(rng.choice(parts) + rng.choice(" \n  ") for _ in range(9)) for _ in range(300)]
    path = TextEncoder.default_path(name)
    whole = Tokenizer.from_file(path)
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert TextEncoder(path, words_kept=5).encode(texts) == expected


def test_digests_keep_unusual_line_ends(spark, tables):
    folder = tables(documents=[document(1, " one\t two \x85"), document(2, "\u2028"), document(3, None)])
    found = {r.doc_id: r.kept_sha256 for r in jobs.substring_dedup_job(spark, folder).collect()}
    kept = {1: "one two \x85", 2: "\u2028", 3: ""}
    assert found == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in kept.items()}


def test_leaks_in_any_script_and_inside_quotes(spark):
    items = [(1, "吾輩は猫である。名前はまだ無い。どこで生れたかとんと見当がつかぬ。"), (2, "nine plain words stand here between two curly quotes")]
    docs = [(1, f"前置きの文章。{items[0][1]}続きの文章。"), (2, f"He said “{items[1][1]}” – twice"), (3, "吾輩は犬である"), (4, None)]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}


def test_unlabelled_texts_pass_and_single_words_are_no_leak(spark, tables):
    leak = "what is the tallest mountain that anyone has ever climbed alone"
    docs = [document(i, f"text number {i} about a mountain and some {'xyz'[i % 3] * i} more", None) for i in range(6)]
    folder = tables(documents=[*docs, document(50, f"so {leak} then", None)], benchmark=[(1, "mountain"), (2, leak)])
    labelled = corpus_pipeline.identify_language(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert labelled.count() == 7
    left = corpus_pipeline.drop_benchmark_leaks(spark, labelled, folder)
    assert sorted(r.doc_id for r in left.collect()) == list(range(6))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(6))
