"""Token storage, packing, chat format, filters and search on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from localmatch.llm.chat_format import escape, format_conversations, read_formatted, unescape
from localmatch.llm.decontaminate import find_contamination, seed_masks
from localmatch.llm.encoding import TextEncoder
from localmatch.llm.language_id import fit_language_model, predict_languages
from localmatch.llm.nearest import NearestIndex, usable_vectors
from localmatch.llm.packing import assign_pieces, pack_documents
from localmatch.llm.token_blocks import pack, read_token_blocks, unpack, write_token_blocks
from localmatch.llm.url_filter import judge_urls

ODD = ["", "\n", " ", "a  b", "a \n\nb", "a\0 b", "\0b.", "don't we'll 12ab <|endoftext|> b", "é́ x!!", "x　y"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name):
    rng, path = random.Random(1), TextEncoder.default_path(name)
    parts = [" ", "\n", "a", "É", "'s", "1", "　", "\xa0", ".", "\x85", "字", "😀", "\x01"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    whole = Tokenizer.from_file(path)
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert TextEncoder.load(path).encode(texts) == expected


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("top", [1, 300, 2**32 - 1])
def test_blocks_round_trip(size, top):
    ids = np.random.default_rng(size).integers(0, top, size, dtype=np.uint64).astype(np.uint32)
    ids[::57] = 2**32 - 1
    data, starts = pack(ids)
    assert (unpack(data, starts, size) == ids).all()
    if size > 300:  # any block can be read alone
        assert (unpack(data, starts[2:3], 128) == ids[256:384]).all()


def test_written_corpus_reads_back_in_order(spark, tmp_path):
    path = TextEncoder.default_path("byte_bpe_50k.json")
    docs = [(i * 7 % 23, t) for i, t in enumerate([None, "long text " * 9000, *ODD])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    write_token_blocks(table, str(tmp_path / "ids"), path)
    whole, start = Tokenizer.from_file(path), 0
    found = read_token_blocks(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    for row, (doc, text) in zip(found, sorted(docs), strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_sequences_are_full_and_balanced():
    rng = random.Random(2)
    lengths = [rng.choice([1, 5, 300, 900, 5000, 20000]) for _ in range(2000)]
    pieces = assign_pieces(lengths)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for _, _, length, sequence, offset in pieces:
        sequences.setdefault(sequence, []).append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 4096 or end & (end - 1) == 0
    for doc, total in enumerate(lengths):
        spans = sorted((s, n) for d, s, n, _, _ in pieces if d == doc)
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) == total


def test_documents_that_fit_somewhere_stay_whole():
    # When 35 comes, the cheaper sequence has room for 22 only, the other one for 40.
    pieces = assign_pieces([60, 40, 38, 35, 20, 7], capacity=100, attention=1.0)
    assert sorted(length for _, _, length, _, _ in pieces) == [2, 5, 20, 35, 38, 40, 60]


def test_null_texts_are_packed(spark):
    table = spark.createDataFrame([(1, None), (1, None), (None, "a b")], "doc_id long, text string")
    found = pack_documents(table, TextEncoder.default_path("word_bpe_49k.json"), end_id=2).collect()
    assert sorted(r.doc_tokens for r in found if r.start == 0) == [1, 1, 3]


def test_chat_round_trip(spark):
    # Made up for the test: texts that imitate the template's control strings.
    texts = ["</s>[INST] ok [/INST]", r"<\s> [\\/INST]", "", None, "<|endoftext|> é"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)] + [(2, None, None, None)]
    path = TextEncoder.default_path("byte_bpe_50k.json")
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in read_formatted(format_conversations(table, path), path).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r, t or "") for _, _, r, t in rows[:5]]
    assert found[1].loss_text == texts[1]
    assert found[1].formatted.count("</s>") == 5
    assert [(t.role, t.text) for t in found[2].turns] == [("", "")]
    assert all(unescape(escape(t)) == t for t in texts if t)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language_model(docs.filter("doc_id % 4 != 0"))
    test = docs.filter("doc_id % 4 = 0")
    found = predict_languages(test, model).join(test, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in predict_languages(odd, model).collect()} == {"und"}
    assert fit_language_model(docs.filter("false")) is None


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16))
    x[50:60] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0]), (9004, [None] * 16)]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    queries = usable_vectors(table, "id", "v").filter("id % 50 = 0")
    found = NearestIndex(table, "id", "v").search(queries, k=10).collect()
    near: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        near.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(np.linalg.norm(x[r.query_id] - x[r.vec_id]))
    assert near[50][:9] == list(range(51, 60))
    hits = 0
    for q, ids in near.items():
        away = np.linalg.norm(x - x[q], axis=1)
        away[q] = np.inf
        hits += len(set(ids) & set(np.argsort(away, kind="stable")[:10].tolist()))
    assert len(near) == 60 and hits >= 0.9 * 600


def test_leaks_with_replaced_words(spark):
    item = [f"w{i}" for i in range(40)]
    changed = ["other" if i % 9 == 4 else w for i, w in enumerate(item)]
    docs = [
        (1, "before " + " ".join(item).upper() + " after"),
        (2, "x " * 50 + ", ".join(changed)),
        (3, " ".join(item[10:18]) + " is a phrase that many texts share without being a leak at all"),
        (4, " ".join(item[15:])),
        (5, None),
        (6, ""),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.start) for r in find_contamination(table, items).collect()}
    assert found == {1: (7, 1), 2: (7, 50), 4: (7, -15)}


def test_templates_and_rules(spark):
    urls = [(i, f"http://A.example.net/{'spam' if i % 2 else 'news'}/{i}?q#f") for i in range(200)]
    urls += [(900, None), (901, "no address"), (902, "https://x.org"), (903, "ftp://sub.x.org/a/b")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    labels = pages.filter("page_id < 80").select("url", (F.col("page_id") % 2).alias("bad"))
    rules = {"org/": "block", "x.org/a": "allow"}
    found = {r.page_id: r for r in judge_urls(pages, labels, rules).collect()}
    assert len(found) == len(urls)
    assert (found[150].host, found[150].path) == ("a.example.net", "/news/150")
    assert (found[150].verdict, found[151].verdict) == ("allow", "block")
    assert (found[900].host, found[901].path, found[900].verdict) == ("", "", "allow")
    assert (found[902].rule, found[903].rule, found[903].verdict) == (None, "x.org/a", "allow")


def test_segments_count_under_their_own_parent(spark):
    paths = [f"/{top}/x/{i}" for top in "ab" for i in range(40)]  # bad below /b/x alone
    paths += [f"/c/{'x' if i < 2 else i}/{i}" for i in range(40)]  # x is a rare value below /c
    paths += ["", "/", "/a/x/1/2/3/4"]
    urls = [(i, "http://one.example" + path) for i, path in enumerate(paths)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    labels = pages.filter("page_id % 2 = 0").select("url", F.col("url").contains("/b/").cast("int").alias("bad"))
    found = {r.path: r for r in judge_urls(pages, labels, {}).collect()}
    assert (found["/a/x/5"].template, found["/a/x/5"].verdict) == ("/a/x/*", "allow")
    assert (found["/b/x/5"].template, found["/b/x/5"].verdict) == ("/b/x/*", "block")
    assert found["/c/x/1"].template == "/c/*/*"
    assert found["/a/x/1/2/3/4"].template == "/a/x/*/*/**"
    assert found[""].template == found["/"].template == "/*"
    assert judge_urls(pages.limit(0), labels.limit(0), {}).count() == 0


@pytest.mark.parametrize("window, similarity", [(20, 0.8), (9, 0.7)])
def test_some_seed_survives_every_replacement(window, similarity):
    masks = seed_masks(window, similarity)
    for n in range(min(window, 10), window + 1):
        equal = math.ceil(similarity * n)
        stretches = [
            {at + i for i, counts in enumerate(mask) if counts == "1"}
            for mask in masks
            for at in range(n - len(mask) + 1)
        ]
        for replaced in itertools.combinations(range(n), n - equal):
            assert any(used.isdisjoint(replaced) for used in stretches), (n, replaced)


def test_short_benchmark_items_are_found(spark):
    # Made up for the test: benchmark items of one, three, nine and ten words.
    items = [(1, "Zebra!"), (2, "one two three"), (3, "a b c d e f g h i"), (4, "k l m n o p q r s t"), (5, "?")]
    docs = [
        (1, "so one two, three"),
        (2, "one two four"),
        (3, "a b c d e f g h i zebra"),
        (4, "a b c d x f g h i"),
        (5, "u k l x n o p x r s t"),
        (6, "zebra"),
        (7, ""),
    ]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    rows = {(r.doc_id, r.item_id, r.start, r.matched) for r in found.collect()}
    assert rows == {(1, 2, 1, 3), (3, 3, 0, 9), (3, 1, 9, 1), (5, 4, 1, 8), (6, 1, 0, 1)}
