"""Removing every byte stretch of a fixed length that occurred earlier.

Texts are compared as UTF-8 bytes over the whole corpus: a byte goes when it
lies in a stretch of ``length`` bytes that also starts earlier, in a document
with a smaller id or further ahead in the same one.

Method: prefix-free parsing. A rolling hash over short grams triggers phrase
borders where it is lowest within ``length`` bytes, so borders depend on the
content alone and equal stretches have their trigger at the same place.

- The parse: every phrase is a row with a hash of all that the stretches around
  its trigger cover. A phrase seen before settles all stretches in it, and so
  does one whose trigger occurs in no other phrase.
- The dictionary: one copy of every phrase whose trigger also occurs in different
  ones, at the edges of repeated text. Two suffix arrays order it: one what
  follows the triggers, one what leads up to them, read backwards. A stretch that
  starts ``k`` bytes ahead of its trigger equals another if the two share ``k``
  bytes before it and the rest after it, which the common lengths of neighbours in
  both arrays tell. So no stretch is ever written out.

The dictionary is ordered in blocks that hold all phrases of a trigger. A trigger
with more phrases than a task should hold has its stretches grouped by content
instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localmatch.llm import repeats
from localmatch.llm.textarrays import (
    byte_hash,
    covered,
    mix,
    ranges,
    signed,
    span_lists,
    text_chunks,
)
from localmatch.session import ship_package
from localmatch.sources.store import new_run_dir, write_table

GRAM_BYTES = 24
BLOCK_PHRASES = 40_000


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the place of the lowest, the last of equal ones."""
    n = len(values)
    if n < width:
        return np.zeros(0, dtype=np.int64)
    low = np.uint64(0xFFFFFFFF)
    keys = (values & ~low) | (low - np.arange(n, dtype=np.uint64))
    reach = 1
    while reach * 2 <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    keys = np.minimum(keys[: n - width + 1], keys[width - reach :])
    return (low - (keys & low)).astype(np.int64)


def _phrases(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text"):
                hashed = byte_hash(data)
                grams = hashed.sliding(gram)
                trigger = lowest_places(grams, length - gram + 1)
                sizes = np.diff(offsets)
                doc = np.repeat(np.arange(rows.num_rows), sizes)[: len(trigger)]
                inside = np.arange(len(trigger)) + length <= offsets[doc + 1]
                # A phrase is a run of stretches that share a trigger.
                first = inside.copy()
                first[1:] &= (trigger[1:] != trigger[:-1]) | (doc[1:] != doc[:-1])
                last = inside.copy()
                last[:-1] &= ~inside[1:] | first[1:]
                first, last = np.flatnonzero(first), np.flatnonzero(last)
                doc, trigger = doc[first], trigger[first]
                phrase = mix(hashed.spans(first, last + length) + (trigger - first).astype(np.uint64))
                yield pa.record_batch(
                    {
                        "core": signed(grams[trigger]),
                        "surroundings": signed(phrase),
                        "doc": rows.column("doc").take(pa.array(doc)),
                        "low": (first - offsets[doc]).astype(np.int32),
                        "high": (last - offsets[doc]).astype(np.int32),
                    }
                )

    return run


def _dictionary(length: int):
    """Copy the phrases named by the spans out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text"):
                row, low, high = span_lists(rows.column("spans"), "low", "high")
                block = np.asarray(rows.column("spans").flatten().field("block"))
                # Where rows repeat an id, a span can lie beyond the end of a text.
                last = np.diff(offsets)[row] - length
                fits = np.flatnonzero(low <= last)
                for at in range(0, len(fits), 1 << 14):
                    part = fits[at : at + (1 << 14)]
                    sizes = np.minimum(high[part], last[part]) - low[part] + length
                    content = data[ranges(offsets[row[part]] + low[part], sizes)]
                    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                    yield pa.record_batch(
                        {
                            "block": block[part],
                            "doc": rows.column("doc").take(pa.array(row[part])),
                            "low": low[part],
                            "phrase": pa.Array.from_buffers(
                                pa.binary(),
                                len(part),
                                [None, pa.py_buffer(ends), pa.py_buffer(content)],
                            ),
                        }
                    )

    return run


def _aligned(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int, step: int) -> np.ndarray:
    """A row of ``width`` bytes per start, read in direction ``step``, zero beyond its size."""
    reach = np.arange(width)
    places = np.clip(starts[:, None] + step * reach, 0, len(data) - 1)
    return np.where(reach < sizes[:, None], data[places], 0).astype(np.uint8)


class SuffixArray:
    """The order of equally wide byte rows, with the length neighbours have in common."""

    def __init__(self, rows: np.ndarray):
        n, width = rows.shape
        self._order = np.argsort(np.ascontiguousarray(rows).view(f"S{width}").ravel(), kind="stable")
        ordered = rows[self._order]
        differ = ordered[1:] != ordered[:-1]
        self._common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        edges = np.concatenate([[-1], self._common, [-1]])
        self.longest = np.empty(n, dtype=np.int64)
        self.longest[self._order] = np.maximum(edges[:-1], edges[1:])

    def classes(self, depth: int) -> np.ndarray:
        """A number per row, the same for rows that share their first ``depth`` bytes."""
        numbers = np.zeros(len(self._order), dtype=np.int64)
        numbers[self._order[1:]] = np.cumsum(self._common < depth)
        return numbers


def _later_in_block(length: int, gram: int):
    """Of a block's phrases, find the stretches that an earlier phrase has too."""

    def run(block: pa.Table) -> pa.Table:
        doc, low = (np.asarray(block.column(c).combine_chunks()) for c in ("doc", "low"))
        order = np.lexsort((low, doc))
        doc, low = doc[order], low[order].astype(np.int64)
        phrases = block.column("phrase").cast(pa.large_binary()).combine_chunks().take(pa.array(order))
        _, ends, content = phrases.buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[phrases.offset : phrases.offset + len(phrases) + 1]
        data = np.frombuffer(content, dtype=np.uint8)
        most = length - gram
        trigger = lowest_places(byte_hash(data).sliding(gram), most + 1)[ends[:-1]]
        before, after = trigger - ends[:-1], np.minimum(ends[1:] - trigger, length)
        following = SuffixArray(_aligned(data, trigger, after, length, 1))
        leading = SuffixArray(_aligned(data, trigger - 1, before, most, -1))
        later = np.zeros((len(doc), most + 3), dtype=np.int8)
        for k in range(most + 1):
            here = (before >= k) & (after >= length - k)
            here &= (leading.longest >= k) & (following.longest >= length - k)
            here = np.flatnonzero(here)
            if len(here) > 1:
                both = leading.classes(k)[here] * len(doc) + following.classes(length - k)[here]
                later[here, k + 1] = 1
                later[here[np.unique(both, return_index=True)[1]], k + 1] = 0
        edges = np.diff(later, axis=1)
        row, nearest = np.nonzero(edges == 1)
        farthest = np.nonzero(edges == -1)[1] - 1
        place = low[row] + before[row]
        return pa.table(
            {
                "doc": doc[row],
                "low": (place - farthest).astype(np.int32),
                "high": (place - nearest).astype(np.int32),
            }
        )

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text"):
                row, low, high = span_lists(rows.column("spans"), "low", "high")
                first, last = offsets[row], offsets[row + 1]
                gone = covered(
                    np.minimum(first + low, last), np.minimum(first + high + length, last), len(data)
                )
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[
                    offsets[:-1][offsets[:-1] < len(data)]
                ]
                removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
                spans = np.concatenate([[0], np.cumsum(begins)])[offsets]
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(),
                    rows.num_rows,
                    [None, pa.py_buffer(offsets - removed), pa.py_buffer(data[~gone])],
                )
                yield pa.record_batch(
                    {
                        "doc": rows.column("doc"),
                        "kept": kept.cast(pa.binary()),
                        "n_bytes": np.diff(offsets),
                        "n_removed": np.diff(removed),
                        "n_spans": np.diff(spans),
                    }
                )

    return run


def remove_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 100,
    gram: int = GRAM_BYTES,
    block_phrases: int = BLOCK_PHRASES,
) -> DataFrame:
    """Documents without byte stretches of ``length`` that occurred earlier.

    Returns one row per row with an id: ``id_col``, ``kept`` (the remaining
    bytes; a cut can fall inside a character), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs). Null texts are empty, and texts shorter
    than ``length`` stay whole. Matches never cross documents. Ids should name
    one row each: of rows that repeat an id and a text, all lose what the
    later one repeats. Other columns are not read. An empty table gives an
    empty one. About ``block_phrases`` phrases are ordered in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = texts.filter("doc is not null")
    parse = texts.mapInArrow(_phrases(length, gram), repeats.ANCHOR_SCHEMA)
    judged = repeats.judge_anchors(parse, within_document=True, keep=("core",))
    # Only phrases of the dictionary are looked up by their trigger again.
    judged = judged.withColumn("core", F.when(F.col("repeat").isNull(), F.col("core")))
    judged = write_table(judged, new_run_dir(spark, "repeated-phrases"))
    entries = judged.filter("repeat is null")
    blocks = entries.count() // block_phrases + 1
    entries = entries.withColumn("block", F.pmod("core", F.lit(blocks)).cast("int"))
    crowded = entries.groupBy("core").count().filter(F.col("count") > block_phrases).select("core")

    def dictionary(part: DataFrame) -> DataFrame:
        spans = part.groupBy("doc").agg(F.collect_list(F.struct("low", "high", "block")).alias("spans"))
        return texts.join(spans, "doc").mapInArrow(
            _dictionary(length), "block int, doc long, low int, phrase binary"
        )

    ordered = (
        dictionary(entries.join(crowded, "core", "left_anti"))
        .groupBy("block")
        .applyInArrow(_later_in_block(length, gram), "doc long, low int, high int")
    )
    starts = F.sequence(F.lit(0), F.octet_length("phrase") - length)
    stretches = (
        dictionary(entries.join(crowded, "core", "left_semi"))
        .select("doc", "low", "phrase", F.explode(starts).alias("at"))
        .select(
            F.substring("phrase", F.col("at") + 1, F.lit(length)).alias("content"),
            "doc",
            (F.col("low") + F.col("at")).alias("start"),
        )
    )
    later = ordered.unionByName(repeats.later_windows(stretches, within_document=True))
    decided = judged.filter("repeat").select("doc", "low", "high")
    spans = repeats.spans_by_document(decided.unionByName(later))
    cut = texts.join(spans, "doc", "left").mapInArrow(
        _cut(length), "doc long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
    return cut.withColumnRenamed("doc", id_col)
