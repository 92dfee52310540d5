"""Removing passages that already occur in an earlier document.

A *window* is a run of consecutive words of one document. Every word covered
by a window that also starts in a document with a smaller id is removed. All
documents are judged on the texts as given, not on what is left of them.

Method: difference-cover anchors. Word positions whose remainder modulo a
period lies in a difference cover are sampled. For any two positions, some
common shift below the period brings both into the sample, so two equal
windows always hold an equal anchor of ``window - period + 1`` words at the
same place. Anchors are then extended to everything their windows cover (see
``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localmatch.llm import repeats
from localmatch.llm.textarrays import (
    RollingHash,
    covered,
    mix,
    ranges,
    signed,
    span_lists,
    text_chunks,
    word_hashes,
    word_spans,
)
from localmatch.session import ship_package
from localmatch.sources.store import new_run_dir, write_table

# Perfect difference sets: every non-zero remainder of the period is the
# difference of exactly one pair, so these are the smallest covers there are.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """(period, sampled remainders as a mask), the period near 60 % of the window."""
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or 8 * p <= 5 * window)
    mask = np.zeros(period, dtype=bool)
    mask[list(DIFFERENCE_COVERS[period])] = True
    return period, mask


def _anchors(window: int):
    period, sampled = cover_for(window)
    width = window - period + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text"):
                hashes, firsts = word_hashes(data, offsets)
                counts = np.diff(firsts)
                doc = np.repeat(np.arange(rows.num_rows), counts)
                place = np.arange(len(hashes)) - firsts[doc]
                last = counts[doc] - window
                keep = (last >= 0) & (place <= last + window - width) & sampled[place % period]
                doc, place, last = doc[keep], place[keep], last[keep]
                low, high = np.maximum(place - period + 1, 0), np.minimum(place, last)
                words, start = RollingHash(hashes), firsts[doc]
                around = words.spans(start + low, start + high + window)
                around = mix(around + (place - low).astype(np.uint64))
                yield pa.record_batch(
                    {
                        "core": signed(words.spans(start + place, start + place + width)),
                        "surroundings": signed(around),
                        "doc": rows.column("doc").take(pa.array(doc)),
                        "low": low.astype(np.int32),
                        "high": high.astype(np.int32),
                    }
                )

    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text"):
                hashes, firsts = word_hashes(data, offsets)
                row, low, high = span_lists(rows.column("spans"), "low", "high")
                # Where rows share an id but not a text, a span may pass the end.
                ends = np.minimum(high + 1, np.diff(firsts)[row] - window + 1)
                low = np.minimum(low, np.maximum(ends, 0))
                ends = np.maximum(ends, low)
                asked = np.flatnonzero(covered(firsts[row] + low, firsts[row] + ends, len(hashes)))
                doc = np.searchsorted(firsts, asked, side="right") - 1
                yield pa.record_batch(
                    {
                        "content": signed(RollingHash(hashes).spans(asked, asked + window)),
                        "doc": rows.column("doc").take(pa.array(doc)),
                        "start": (asked - firsts[doc]).astype(np.int32),
                    }
                )

    return run


def _strip(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text"):
                starts, _, firsts = word_spans(data, offsets)
                row, low, high = span_lists(rows.column("spans"), "low", "high")
                first, last = firsts[row], firsts[row + 1]
                gone = covered(
                    np.minimum(first + low, last), np.minimum(first + high + window, last), len(starts)
                )
                # A removed word goes with the white space up to the next word.
                word_ends = np.append(starts[1:], len(data))
                word_ends = np.minimum(word_ends, np.repeat(offsets[1:], np.diff(firsts)))
                keep = np.ones(len(data), dtype=bool)
                keep[ranges(starts[gone], (word_ends - starts)[gone])] = False
                kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
                removed = np.concatenate([[0], np.cumsum(gone)])[firsts]
                text = pa.LargeStringArray.from_buffers(
                    rows.num_rows, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[keep])
                )
                yield pa.record_batch(
                    {
                        "doc": rows.column("doc"),
                        "text": text.cast(pa.string()),
                        "n_words": np.diff(firsts),
                        "n_removed": np.diff(removed),
                    }
                )

    return run


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """(doc, spans): per document, the window starts that repeat a smaller id.

    Documents without any are left out. Rows with a null id take no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = texts.filter("doc is not null")
    judged = write_table(
        repeats.judge_anchors(
            texts.mapInArrow(_anchors(window), repeats.ANCHOR_SCHEMA), within_document=False
        ),
        new_run_dir(spark, "repeated-anchors"),
    )
    undecided = repeats.spans_by_document(judged.filter("repeat is null"))
    windows = texts.join(undecided, "doc").mapInArrow(
        _windows(window), "content long, doc long, start int"
    )
    later = repeats.later_windows(windows, within_document=False)
    decided = judged.filter("repeat").select("doc", "low", "high")
    return repeats.spans_by_document(decided.unionByName(later))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """Documents without the passages that repeat a document with a smaller id.

    Words are ``[^\\x20\\x09-\\x0D]+``, compared unchanged. Returns one row per
    row with an id: ``id_col``, ``text_col`` (what is left; null texts become
    empty), ``n_words`` and ``n_removed``. A removed word takes the white space
    after it along; other white space stays. Documents shorter than the window
    stay whole. Rows that repeat an id count as one document: they do not make
    each other go, and each is returned. Other columns are not read.
    """
    spans = repeated_passages(docs, id_col, text_col, window)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    stripped = (
        texts.filter("doc is not null")
        .join(spans, "doc", "left")
        .mapInArrow(_strip(window), "doc long, text string, n_words long, n_removed long")
    )
    return stripped.select(
        F.col("doc").alias(id_col), F.col("text").alias(text_col), "n_words", "n_removed"
    )
