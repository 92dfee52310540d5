"""Drawing documents that resemble a target text collection.

Every run of consecutive words is a feature, hashed into a fixed number of
buckets. A bucket's gain is the logarithm of how much more often the target
uses it than the corpus does. A document's weight is the sum of its gains;
adding Gumbel noise to the weights and taking the highest turns this into
importance resampling without replacement.

Separators are collapsed to single spaces first. Then one regular expression
with overlapping matches and a border check at both ends yields the features
as they stand in the text, ready to be hashed. Texts are scanned twice, once
to count and once to weigh, which costs less than storing all features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localmatch.llm.textarrays import text_chunks
from localmatch.operators.indexing import dense_index
from localmatch.session import ship_package
from localmatch.sources.store import new_run_dir, write_table

# ASCII letters in lower case and digits stay, other ASCII characters separate
# words, and the bytes of all further characters belong to words.
_PLAIN = "".join(chr(i).lower() if chr(i).isalnum() else " " for i in range(128)).encode()
_PLAIN += bytes(range(128, 256))


def _patterns(longest: int) -> list[regex.Pattern]:
    """One pattern for each number of words up to ``longest``."""
    word = rb"[^ ]++"
    return [
        regex.compile(rb"(?<![^ ])" + word + (b" " + word) * n + rb"(?![^ ])") for n in range(longest)
    ]


def feature_hashes(text: bytes, patterns: list[regex.Pattern]) -> tuple[int, np.ndarray]:
    """(number of words, CRC-32 of every feature) of a UTF-8 text."""
    plain = b" ".join(text.translate(_PLAIN).split())
    found = [
        np.fromiter((crc32(m[0]) for m in p.finditer(plain, overlapped=True)), dtype=np.uint32)
        for p in patterns
    ]
    return len(found[0]), np.concatenate(found)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes]]]:
    for batch in batches:
        for rows, data, offsets in text_chunks(batch, "text"):
            raw = memoryview(data)
            spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
            yield rows, (bytes(raw[a:b]) for a, b in spans)


def _count(buckets: int, longest: int):
    def run(batches):
        patterns = _patterns(longest)
        counts = np.zeros(buckets, dtype=np.int64)
        for _, texts in _texts(batches):
            hashes = np.concatenate([feature_hashes(text, patterns)[1] for text in texts])
            counts += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used, "n": counts[used]})

    return run


def _weigh(gains: np.ndarray, longest: int):
    def run(batches):
        patterns = _patterns(longest)
        for rows, texts in _texts(batches):
            out = []
            for text in texts:
                words, hashes = feature_hashes(text, patterns)
                out.append((words, len(hashes), int(gains[hashes % np.uint32(len(gains))].sum())))
            words, features, weight = np.array(out, dtype=np.int64).T
            yield pa.record_batch(
                {"id": rows.column("id"), "n_words": words, "n_features": features, "weight": weight}
            )

    return run


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks send one count a bucket."""
    ship_package(texts.sparkSession)
    partial = texts.select(F.col(text_col).alias("text")).mapInArrow(
        _count(buckets, longest), "bucket long, n long"
    )
    counts = np.zeros(buckets, dtype=np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * ln) of each bucket's smoothed share in the target over that in the corpus."""
    buckets = len(corpus)
    above = (target + 1.0) * (corpus.sum() + float(buckets))
    below = (corpus + 1.0) * (target.sum() + float(buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in above / below], dtype=np.int64)


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """floor(1000 * g) with a standard Gumbel value g that depends on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, most fitting first.

    Returns per row of ``docs``: ``id_col``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (from 1 in the order of the draw, null if
    not drawn). Features are all runs of 1 to ``longest`` words.

    Null and empty texts have no features and weight 0. Rows that repeat an id are
    drawn one by one, in any order among equals; a row without an id has no score
    and is never drawn. Empty tables give an empty result; an empty target gives
    every bucket a gain that depends on the corpus alone. Other columns are not read.
    """
    spark = docs.sparkSession
    gains = bucket_gains(
        bucket_counts(docs, text_col, buckets, longest),
        bucket_counts(target, text_col, buckets, longest),
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    weighed = texts.mapInArrow(
        _weigh(gains, longest), "id long, n_words long, n_features long, weight long"
    )
    weighed = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
    weighed = write_table(weighed, new_run_dir(spark, "importance"))
    enough = F.col("n_words") >= min_words
    drawn = weighed.filter(enough).count() * percent // 100
    ranked = dense_index(
        weighed.filter(enough & F.col("id").isNotNull()), [F.desc("score"), F.asc("id")], "place"
    )
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    out = ranked.withColumn("rank", rank).drop("place")
    rest = weighed.filter(~enough | F.col("id").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return out.unionByName(rest).withColumnRenamed("id", id_col)
