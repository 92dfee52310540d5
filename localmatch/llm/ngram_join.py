"""Joining documents whose word n-gram sets have a high Jaccard similarity.

Method: vertical partitioning. The global order of n-grams (by hash) is cut
into fragments, and every set with it. Two sets above the threshold differ in
at most ``d`` n-grams, so with more than ``d`` fragments one of them is equal
in both. Equal fragments bring candidates together in groups, one for the
first set of each equal fragment.

Some of them merely share a passage. A sketch with one bit for each n-gram,
whether its fragment of the order holds an odd number of them, tells most of
these apart: sets differ in at least as many n-grams as sketches do in bits, so
no link is lost. For what is left, overlaps are counted fragment by fragment and
summed for each pair.

Documents with equal sets count as one from the start. The result is each
document's component, so no table of pairs is built: candidates are compared in
blocks of bounded size, and a block reports only the links that connect it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from localmatch.llm.components import connected_components
from localmatch.llm.textarrays import (
    RollingHash,
    lower_ascii,
    mix,
    ranges,
    signed,
    text_chunks,
    word_hashes,
)
from localmatch.session import ship_package
from localmatch.sources.store import new_run_dir, write_table

BLOCK_SETS = 512
TASK_SETS = 1 << 14
BLOCK_VALUES = 1 << 20
COLUMNS = 1 << 12


def ngram_sets(
    data: np.ndarray, offsets: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram) of every distinct n-gram in hash order, and each text's first."""
    hashes, firsts = word_hashes(lower_ascii(data), offsets)
    counts = np.diff(firsts)
    per_text = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    starts = ranges(firsts[:-1], per_text)
    grams = RollingHash(hashes).spans(starts, np.minimum(starts + words, firsts[text + 1]))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    text, grams = text[fresh], grams[fresh]
    return text, grams, np.searchsorted(text, np.arange(len(counts) + 1))


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 of ``values[firsts[i]:firsts[i + 1]]``."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]


def _set_hashes(grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return mix(_sums(mix(grams), firsts) + np.diff(firsts).astype(np.uint64))


def parity_sketches(grams: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all sketches, and where each starts.

    A bit tells whether an odd number of n-grams falls on it. A sketch has a power
    of two bits, at least one for each n-gram; folding halves makes it shorter.
    """
    sizes = np.diff(firsts)
    bits = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
    starts = np.append(0, np.cumsum(bits))
    place = (mix(grams) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(place + np.repeat(starts[:-1], sizes), minlength=starts[-1])
    return np.packbits(counts.astype(np.uint8) & 1, bitorder="little"), starts // 8


class SizeClasses:
    """Set sizes grouped so that linked sets are in the same or neighbouring classes.

    ``differences[k]`` bounds the n-grams in which two linked sets differ when
    the smaller one is in class ``k``.
    """

    def __init__(self, percent: int, largest: int):
        bounds = [1]
        while bounds[-1] <= largest:
            bounds.append(bounds[-1] * 100 // percent + 1)
        bounds.append(bounds[-1] * 100 // percent + 1)
        self.bounds = np.array(bounds)
        self.differences = (100 - percent) * (self.bounds[1:] - 1) // percent

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, sizes, side="right") - 1


def fragment_keys(
    text: np.ndarray, grams: np.ndarray, firsts: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of the fragments under which each set can meet linked ones.

    Empty fragments give no key. Two linked sets without an equal filled
    fragment both have no more than ``d`` filled ones; such sets also use every
    single n-gram as a fragment, of which they have more than ``d``.
    """
    sizes = np.diff(firsts)
    classes = SizeClasses(percent, int(sizes.max(initial=1)))
    own = classes.of(np.maximum(sizes, 1))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    mixed = mix(grams)
    for scheme in (own, own - 1):
        allowed = np.where(scheme >= 0, classes.differences[np.maximum(scheme, 0)], 0)
        # Sets that may not differ at all have been merged already.
        chosen = (allowed > 0)[text]
        owner, values = text[chosen], mixed[chosen]
        if not len(owner):
            continue
        parts = (allowed + 3 + allowed // 16).astype(np.uint64)[owner]
        fragment = ((grams[chosen] >> np.uint64(32)) * parts) >> np.uint64(32)
        first = np.ones(len(owner), dtype=bool)
        first[1:] = (fragment[1:] != fragment[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(first)
        content = _sums(values, np.append(first, len(values)))
        label = mix(scheme[owner[first]].astype(np.uint64) << np.uint64(32) | fragment[first])
        found.append((owner[first], mix(content + label)))
        few = np.bincount(owner[first], minlength=len(sizes)) <= allowed
        single = few[owner]
        label = mix(~scheme[owner[single]].astype(np.uint64))
        found.append((owner[single], mix(values[single] + label)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose rows begin at the bytes ``starts`` of ``values``."""
    buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(values)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, buffers).cast(
        pa.binary()
    )


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text"):
                _, grams, firsts = ngram_sets(data, offsets, words)
                yield pa.record_batch(
                    {
                        "doc": rows.column("doc"),
                        "n_ngrams": np.diff(firsts),
                        "same": signed(_set_hashes(grams, firsts)),
                        "sketch": _binaries(*parity_sketches(grams, firsts)),
                    }
                )

    return run


def _fragments(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets of this partition: copies add nothing
        for batch in batches:
            for _, data, offsets in text_chunks(batch, "text"):
                text, grams, firsts = ngram_sets(data, offsets, words)
                same = signed(_set_hashes(grams, firsts))
                new = np.zeros(len(same), dtype=bool)
                for i, value in enumerate(same.tolist()):
                    if value not in seen:
                        seen.add(value)
                        new[i] = True
                owner, keys = fragment_keys(text, grams, firsts, percent)
                chosen = new[owner]
                yield pa.record_batch({"key": signed(keys[chosen]), "same": same[owner[chosen]]})

    return run


def _list_ngrams(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text"):
                _, grams, firsts = ngram_sets(data, offsets, words)
                columns = {n: rows.column(n) for n in ("node", "cluster", "block", "blocks")}
                content = {"n_ngrams": np.diff(firsts), "content": _binaries(grams, 8 * firsts)}
                yield pa.record_batch(columns | content)

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, counted by fragments of the n-gram order and summed."""
    sizes = [len(s) for s in left + right]
    order, place = np.unique(np.concatenate(left + right), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    by_place = np.argsort(place, kind="stable")
    place, owner = place[by_place], owner[by_place]
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, len(order), COLUMNS):
        a, b = np.searchsorted(place, (start, start + COLUMNS))
        has = np.zeros((len(sizes), min(COLUMNS, len(order) - start)), dtype=np.float32)
        has[owner[a:b], place[a:b] - start] = 1
        total += (has[: len(left)] @ has[len(left) :].T).astype(np.int64)
    return total


def _folded(sketches: list[np.ndarray], length: int) -> np.ndarray:
    return np.stack([np.bitwise_xor.reduce(s.reshape(-1, length), axis=0) for s in sketches])


def least_differences(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For all pairs of sketches (as bytes), the bits in which they differ at the shorter length."""
    a, b = np.array([len(s) for s in left]), np.array([len(s) for s in right])
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for length in np.unique(np.concatenate([a, b])).tolist():
        rows, columns = np.flatnonzero(a >= length), np.flatnonzero(b >= length)
        if not len(rows) or not len(columns):
            continue
        x = _folded([left[i] for i in rows], length)
        y = _folded([right[i] for i in columns], length)
        differ = np.zeros((len(rows), len(columns)), dtype=np.int64)
        for start in range(0, length, COLUMNS // 8):
            p, q = (np.unpackbits(z[:, start : start + COLUMNS // 8], axis=1) for z in (x, y))
            p, q = p.astype(np.float32), q.astype(np.float32)
            both = p @ q.T
            differ += (p.sum(axis=1)[:, None] + q.sum(axis=1) - 2 * both).astype(np.int64)
        # Longer lengths come later and replace what their pairs have so far.
        total[np.ix_(rows, columns)] = differ
    return total


def linked_sets(percent: int, sizes_a, sizes_b, a: list[np.ndarray], b: list[np.ndarray]):
    """Which pairs of n-gram sets are linked."""
    common = overlaps([x.view(np.uint64) for x in a], [x.view(np.uint64) for x in b])
    return 100 * common >= percent * (sizes_a[:, None] + sizes_b - common)


def linkable_sketches(percent: int, sizes_a, sizes_b, a: list[np.ndarray], b: list[np.ndarray]):
    """Which pairs of sets may be linked by their sketches."""
    most = (100 - percent) * (sizes_a[:, None] + sizes_b)
    return (100 + percent) * least_differences(a, b) <= most


def connecting_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever ``linked`` (a symmetric matrix) connects."""
    todo, links = np.ones(len(linked), dtype=bool), []
    for start in range(len(linked)):
        if not todo[start]:
            continue
        todo[start] = False
        edge = [start]
        while edge:
            near = np.flatnonzero(linked[edge].any(axis=0) & todo)
            todo[near] = False
            links += [(start, int(i)) for i in near]
            edge = near.tolist()
    return links


def _compare(percent: int, linked_pairs: Callable):
    """Connecting links within blocks, or between two blocks, of each cluster."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cluster").combine_chunks()
        names = ("cluster", "node", "second", "two", "n_ngrams")
        cluster, nodes, second, two, sizes = (np.asarray(table.column(n)) for n in names)
        content = [np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in table.column("content")]
        found = []
        cuts = (np.flatnonzero(cluster[1:] != cluster[:-1]) + 1).tolist()
        for s, e in zip([0, *cuts], [*cuts, len(nodes)], strict=True):
            a = np.arange(s, e)[~second[s:e]]
            b = np.arange(s, e)[second[s:e]] if two[s] else a
            if not len(a) or not len(b):
                continue
            pairs = linked_pairs(
                percent, sizes[a], sizes[b], [content[i] for i in a], [content[i] for i in b]
            )
            linked = np.zeros((e - s, e - s), dtype=bool)
            linked[np.ix_(a - s, b - s)] = pairs
            found += [(nodes[s + i], nodes[s + j]) for i, j in connecting_links(linked | linked.T)]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _blocks(members: DataFrame) -> tuple[DataFrame, int]:
    """Cut clusters into blocks that one task can hold two of.

    Takes (node, cluster, load), the load in values of eight bytes; returns (node,
    cluster, block, blocks), and the number of tasks that clusters of a single
    block share.
    """
    sized = members.groupBy("cluster").agg(F.count("node").alias("sets"), F.sum("load").alias("load"))
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("load") / BLOCK_VALUES))
    sized = sized.withColumn("blocks", blocks.cast("int"))
    tasks = F.sum("load") / BLOCK_VALUES + F.sum("sets") / TASK_SETS
    shared = int(sized.filter("blocks = 1").agg(tasks).first()[0] or 0) + 1
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(sized.select("cluster", "blocks"), "cluster").withColumn("block", block)
    return dealt.select("node", "cluster", "block", "blocks"), shared


def _comparison_tasks(blocks: DataFrame, shared: int) -> DataFrame:
    """One row for each pair of blocks that a set's block is part of."""
    dealt = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left, right = F.least("block", "other"), F.greatest("block", "other")
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(shared)))
    return dealt.select(
        task.otherwise(F.xxhash64("cluster", left, right)).alias("task"),
        "cluster",
        "node",
        "n_ngrams",
        "content",
        (left != right).alias("two"),
        (F.col("block") > F.col("other")).alias("second"),
    )


def _linkable(groups: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """(node, component) of sets that their sketches may link within ``groups`` (node, cluster)."""
    spark = groups.sparkSession
    sketches = distinct.select(F.col("same").alias("node"), "n_ngrams", F.col("sketch").alias("content"))
    load = distinct.select(F.col("same").alias("node"), F.ceil(F.length("sketch") / 8).alias("load"))
    groups = write_table(groups.join(load, "node"), new_run_dir(spark, "ngram-groups"))
    blocks, shared = _blocks(groups)
    compared = _comparison_tasks(blocks.join(sketches, "node"), shared).groupBy("task")
    found = compared.applyInArrow(_compare(percent, linkable_sketches), "a long, b long")
    return connected_components(found)


def similar_documents(
    docs: DataFrame,
    words: int = 4,
    percent: int = 85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Components of documents linked by ``100 * |A & B| >= percent * |A | B|``.

    A document's set holds its distinct ``words``-word n-grams, with A-Z in lower
    case; a shorter document is one n-gram. Returns one row per row with an id:
    ``id_col``, ``n_ngrams`` and ``component_id``, the smallest id reachable by
    links, the document's own included. Null texts and texts without a word have
    no n-grams and no links. Rows that repeat an id stay separate rows. Other
    columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = texts.filter("doc is not null")
    sets = write_table(
        texts.mapInArrow(_describe(words), "doc long, n_ngrams long, same long, sketch binary"),
        new_run_dir(spark, "ngram-sets"),
    )
    distinct = sets.filter("n_ngrams > 0").groupBy("same")
    distinct = distinct.agg(
        F.min("doc").alias("doc"),
        F.first("n_ngrams").alias("n_ngrams"),
        F.first("sketch").alias("sketch"),
    )

    fragments = texts.mapInArrow(_fragments(words, percent), "key long, same long")
    meeting = fragments.withColumn("first", F.min("same").over(Window.partitionBy("key")))
    meeting = meeting.filter("same != first").select(F.col("same").alias("node"), "first")
    # The first set belongs to its own group.
    node = F.explode(F.array("node", "first")).alias("node")
    groups = meeting.distinct().select(node, F.col("first").alias("cluster")).distinct()

    clusters = _linkable(groups, distinct, percent).withColumnRenamed("node", "same")
    members = clusters.join(distinct, "same").select(
        F.col("doc").alias("node"), F.col("component").alias("cluster"), F.col("n_ngrams").alias("load")
    )
    blocks, shared = _blocks(members)
    listed = texts.withColumnRenamed("doc", "node").join(blocks, "node").mapInArrow(
        _list_ngrams(words),
        "node long, cluster long, block int, blocks int, n_ngrams long, content binary",
    )
    compared = _comparison_tasks(listed, shared).groupBy("task")
    found = compared.applyInArrow(_compare(percent, linked_sets), "a long, b long")
    linked = connected_components(found)

    named = distinct.select("same", F.col("doc").alias("node")).join(linked, "node", "left")
    named = named.select("same", F.coalesce("component", "node").alias("component_id"))
    return sets.join(named, "same", "left").select(
        F.col("doc").alias(id_col),
        "n_ngrams",
        F.coalesce("component_id", "doc").alias("component_id"),
    )
