"""Predicting the language of texts, family first.

Closely related languages share most letter sequences, so one flat classifier
spends its weights on telling families apart. Here a first set of linear
support vector machines picks the family, and a second set, one for every pair
of languages within it, picks the language.

Features are the relative frequencies of a whole text's letter trigrams, hashed
to a fixed number of buckets. The machines are fitted on a bounded sample of
labelled rows; prediction reads every text once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from localmatch.llm.textarrays import text_chunks
from localmatch.session import ship_package

BUCKETS = 4096
ROWS_PER_CHUNK = 512  # each takes all buckets
SAMPLE_ROWS = 4000
UNDETERMINED = "und"

# ISO 639-1 codes by language family; any other label is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def trigram_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of bucket frequencies per text; texts under three bytes are zero."""
    # Setting this bit puts Latin letters, accented ones too, in lower case.
    folded = (data | 0x20).astype(np.uint32)
    rows = len(offsets) - 1
    if len(folded) < 3:
        return np.zeros((rows, BUCKETS), dtype=np.float32)
    grams = folded[:-2] | folded[1:-1] << 8 | folded[2:] << 16
    bucket = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
    text = np.repeat(np.arange(rows), np.diff(offsets))[: len(grams)]
    inside = np.arange(2, len(data)) < offsets[text + 1]
    counts = np.bincount(text[inside] * BUCKETS + bucket[inside], minlength=rows * BUCKETS)
    counts = counts.reshape(rows, BUCKETS).astype(np.float32)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def fit_machine(z: np.ndarray, positive: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss, L2) by accelerated descent.

    ``z`` is standardised in place, so that no second copy of the sample exists.
    """
    center = z.mean(axis=0)
    spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", z, z) / len(z) - center * center, 0)) + 1e-4
    scale = (spread * np.sqrt(z.shape[1])).astype(np.float32)
    z -= center
    z /= scale
    unit = np.float32(1 / np.sqrt(z.shape[1]))  # the constant feature of the bias
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    step = 0.5 / ((share * (np.einsum("ij,ij->i", z, z) + unit * unit)).sum() + 1e-3)
    w = ahead = np.zeros(z.shape[1] + 1, dtype=np.float32)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (z @ ahead[:-1] + unit * ahead[-1]))
        pull = (share * slack * y).astype(np.float32)
        gradient = 1e-3 * ahead - 2 * np.append(pull @ z, unit * pull.sum())
        nearer = (ahead - step * gradient).astype(np.float32)
        ahead = (nearer + k / (k + 3) * (nearer - w)).astype(np.float32)
        w = nearer
    weights = w[:-1] / scale
    return weights, float(unit * w[-1] - center @ weights)


@dataclass
class Duels:
    """One-versus-one machines over ``names``."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Duels:
        names = sorted(set(labels.tolist()))
        pairs = list(combinations(range(len(names)), 2))
        machines = []
        for a, b in pairs:
            rows = (labels == names[a]) | (labels == names[b])
            machines.append(fit_machine(x[rows], labels[rows] == names[a]))
        weights = np.array([w for w, _ in machines], dtype=np.float32).reshape(-1, x.shape[1])
        return cls(names, pairs, weights.T, np.array([b for _, b in machines]))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(winner, score) per row: most duels won, then the wider margins."""
        sure = 1 / (1 + np.exp(-4 * np.clip(x @ self.weights + self.biases, -8, 8)))
        won = np.zeros((len(x), len(self.names)))
        least = np.ones_like(won)
        for duel, (a, b) in enumerate(self.pairs):
            for name, chance in ((a, sure[:, duel]), (b, 1 - sure[:, duel])):
                won[:, name] += (chance > 0.5) + chance / len(self.names)
                least[:, name] = np.minimum(least[:, name], chance)
        winner = won.argmax(axis=1)
        return winner, least[np.arange(len(x)), winner]


@dataclass
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.decide(x)
        names = np.full(len(x), UNDETERMINED, dtype=object)
        for index, name in enumerate(self.families.names):
            rows = np.flatnonzero(family == index)
            if len(rows):
                duels = self.languages[name]
                language, inner = duels.decide(x[rows])
                names[rows] = np.array(duels.names, dtype=object)[language]
                score[rows] = np.minimum(score[rows], inner)
        return names, score


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_chunks(batch, "text", most_rows=ROWS_PER_CHUNK):
            content = [x.astype(np.float16).tobytes() for x in trigram_frequencies(data, offsets)]
            yield pa.record_batch({"lang": rows.column("lang"), "features": pa.array(content, pa.binary())})


def fit_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel | None:
    """Fit on about ``sample_rows`` labelled rows, the same number of each language.

    Rows without text, label or id are not used. Which rows are sampled depends
    on their ids only. Returns None when there are no labelled rows.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).dropna()
    languages = rows.select("lang").distinct().count()
    if not languages:
        return None
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc"), "doc")
    ids = rows.select("doc", "lang").withColumn("place", F.row_number().over(order))
    ids = ids.filter(F.col("place") <= max(10, sample_rows // languages)).select("doc", "lang")
    sample = rows.join(F.broadcast(ids.distinct()), ["doc", "lang"])  # as many rows as the sample
    found = sample.select("text", "lang").mapInArrow(_features, "lang string, features binary")
    found = found.toArrow()
    x = np.empty((found.num_rows, BUCKETS), dtype=np.float32)
    for row, features in enumerate(found.column("features")):
        x[row] = np.frombuffer(features.as_buffer(), dtype=np.float16)
    labels = np.array(found.column("lang").to_pylist(), dtype=object)
    del found
    families = np.array([family_of(lang) for lang in labels], dtype=object)
    return LanguageModel(
        Duels.fit(x, families),
        {f: Duels.fit(x[families == f], labels[families == f]) for f in set(families.tolist())},
    )


def _predict(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, "text", most_rows=ROWS_PER_CHUNK):
                letters = np.asarray(rows.column("letters").fill_null(False))
                names = np.full(rows.num_rows, UNDETERMINED, dtype=object)
                score = np.zeros(rows.num_rows)
                if model is None:
                    names[letters] = None
                elif letters.any():
                    x = trigram_frequencies(data, offsets)[letters]
                    names[letters], score[letters] = model.predict(x)
                yield pa.record_batch(
                    {"doc": rows.column("doc"), "lang_pred": pa.array(names, pa.string()), "score": score}
                )

    return run


def predict_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    Texts that are null or have no letter are ``und`` with score 0. Without a model the
    others get no prediction. An empty table gives an empty result. Other columns are
    not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"),
        F.col(text_col).alias("text"),
        F.col(text_col).rlike(r"\p{L}").alias("letters"),
    )
    return texts.mapInArrow(
        _predict(model), "doc long, lang_pred string, score double"
    ).withColumnRenamed("doc", id_col)
