"""Finding benchmark passages in training documents, also with words replaced.

Method: spaced seeds. A seed hashes some of the words in a short stretch and
ignores the others by a fixed mask, so a replaced word only spoils the seeds
that look at it. The masks are chosen so that however the allowed number of
words is replaced, one seed is left whole. Seeds of the benchmark are joined with
those at every position of every document. Around each hit, document and
benchmark are aligned and compared word by word. Everything is DataFrame
operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1 marks a word that counts. In 10 to 20 words with up to a fifth replaced, one of
# these always meets equal words only. Longer stretches have such a part.
MASKS = ("110111", "111000101", "101011001")
MASKS_SIMILARITY = 0.8
# Shorter items say too little to be recognised with a word replaced.
SHORTEST_SIMILAR = 10
# All of ASCII but letters and digits; plain ranges match faster than letter classes.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"
# The same with Latin-1 and the blocks of general, East Asian and full-width punctuation.
# It takes twice the time, so only texts with such characters are split by it.
ALL_SEPARATORS = (
    r"[\x00-/:-@\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u3004\u3008-\u3020\u3030"
    r"\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+"
)
BEYOND_LETTERS = r"[\x80-\xbf\u0e00-\uffff]"
# Thai, Lao, Burmese, Khmer, kana and Chinese characters, written without spaces.
UNSPACED = r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff])"
BROADCAST_SEEDS = 1_000_000


def words_of(text: Column) -> Column:
    """Words in lower case, without punctuation; null texts have none.

    In scripts written without spaces every character counts as a word.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.regexp_replace(text, UNSPACED, " $1 ")
    words = F.when(text.rlike(BEYOND_LETTERS), F.split(spaced, ALL_SEPARATORS))
    return F.array_remove(words.otherwise(F.split(text, SEPARATORS)), "")


def seed_masks(window: int, similarity: float, shortest: int = SHORTEST_SIMILAR) -> tuple[str, ...]:
    """Masks of which one fits any ``shortest`` to ``window`` words of the given similarity."""
    if window >= shortest >= SHORTEST_SIMILAR and similarity >= MASKS_SIMILARITY:
        return MASKS
    # k replaced words leave k + 1 runs of equal ones; the longest has this length at least.
    lengths = range(min(window, shortest), window + 1)
    run = min(n // (n - math.ceil(similarity * n) + 1) for n in lengths)
    return ("1" * max(1, run),)


def _seed_rows(df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """(id, place, seed) of all seeds at every position of (id, words).

    The words are laid side by side, shifted by one each, so that a position is
    one generated row and its hashes are compiled code. Where a mask reaches
    beyond the last word, its seed is null.
    """
    count = F.greatest(F.lit(0), F.size("words") - (min(map(len, masks)) - 1))
    span = max(map(len, masks))
    lanes = F.arrays_zip(*[F.slice("words", i + 1, count).alias(f"w{i}") for i in range(span)])
    rows = df.select("id", F.posexplode(lanes).alias("place", "near"))
    seeds = []
    for mask in masks:
        used = [F.col("near")[f"w{i}"] for i, counts in enumerate(mask) if counts == "1"]
        seeds.append(F.when(used[-1].isNotNull(), F.xxhash64(F.lit(int(mask, 2)), *used)))
    return rows.select("id", "place", F.explode(F.array(*seeds)).alias("seed"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 20,
    similarity: float = 0.8,
    shortest_similar: int = SHORTEST_SIMILAR,
) -> DataFrame:
    """Benchmark items that occur in documents.

    An item occurs where, in some ``window`` consecutive words of it (all of a
    shorter item), at least ``similarity`` of the words stand at the same places
    of the document. Returns ``id_col``, ``item_col``, start (the document word
    where the item begins, negative if its beginning is cut off), matched (equal
    words along the whole item) and item_words, one row for each alignment.
    Clean documents give no row. Items under ``shortest_similar`` words occur only where
    all their words stand unchanged; items without words never do. Rows with a null id
    are left out, and rows that repeat an id count as one document. Empty tables give an
    empty result. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    texts = texts.filter("id is not null")
    items = benchmark.select(F.col(item_col).alias("id"), words_of(F.col(item_text_col)).alias("words"))
    items = items.filter(F.col("id").isNotNull() & (F.size("words") > 0)).distinct()

    masks = seed_masks(window, similarity, shortest_similar)
    seeds = _seed_rows(items.filter(F.size("words") >= shortest_similar), masks)
    short = items.select(F.size("words").alias("n")).filter(F.col("n") < shortest_similar)
    for (n,) in sorted(short.distinct().collect()):
        whole = "1" * n
        seeds = seeds.unionByName(_seed_rows(items.filter(F.size("words") == n), (whole,)))
        masks = masks if whole in masks else (*masks, whole)
    wanted = seeds.select("seed", F.col("id").alias("item"), F.col("place").alias("at"))
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)  # counted just now
    hits = _seed_rows(texts, masks).join(wanted, "seed")
    hits = hits.select("id", "item", (F.col("place") - F.col("at")).alias("start")).distinct()

    asked = hits.join(items.select(F.col("id").alias("item"), F.col("words").alias("item_words")), "item")
    asked = asked.groupBy("id").agg(F.collect_list(F.struct("item", "start", "item_words")).alias("asked"))
    place = lambda a, i: F.when(a["start"] + i >= 0, F.get(F.col("words"), a["start"] + i))
    equal = lambda a: F.transform(
        a["item_words"], lambda w, i: F.coalesce((w == place(a, i)).cast("int"), F.lit(0))
    )
    aligned = F.transform(
        "asked", lambda a: F.struct(a["item"].alias("item"), a["start"].alias("start"), equal(a).alias("equal"))
    )
    found = texts.join(asked, "id").select("id", F.inline(aligned))
    total = lambda values: F.aggregate(values, F.lit(0), lambda x, y: x + y)
    short = F.size("equal") < shortest_similar
    length = F.when(short, F.size("equal")).otherwise(F.least(F.size("equal"), F.lit(window)))
    needed = F.when(short, length).otherwise(similarity * length)
    close = F.exists(
        F.sequence(F.lit(1), F.size("equal") - length + 1),
        lambda s: total(F.slice("equal", s, length)) >= needed,
    )
    return found.filter(close).select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_col),
        "start",
        total(F.col("equal")).alias("matched"),
        F.size("equal").alias("item_words"),
    )
