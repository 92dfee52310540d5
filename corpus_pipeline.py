"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages in order. Each stage is written to
the shared folder and read again, so a stage starts from files and a lost
executor never repeats an earlier one. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localmatch.llm.decontaminate import find_contamination
from localmatch.llm.encoding import TextEncoder
from localmatch.llm.language_id import UNDETERMINED, fit_language_model, predict_languages
from localmatch.llm.ngram_join import similar_documents
from localmatch.llm.packing import pack_documents
from localmatch.llm.substring_dedup import remove_repeated_passages
from localmatch.sources.store import new_run_dir, write_table
from localmatch.sources.tables import table_path

LEAK_WORDS = 8


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _one_text_per_id(docs: DataFrame) -> DataFrame:
    """Give texts without an id, and all but one of the different texts of an id, a new id.

    New ids are negative and depend on the old id and the text alone.
    """
    mark = F.xxhash64("doc_id", "text")
    new_id = F.lit(-1) - mark.bitwiseAND(F.lit((1 << 63) - 1))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", new_id))
    marks = docs.groupBy("doc_id").agg(F.min(mark).alias("_first"), F.max(mark).alias("_last"))
    shared = marks.filter("_first != _last").drop("_last")
    if shared.isEmpty():
        return docs
    kept = F.col("_first").isNull() | (mark == F.col("_first"))
    own_id = F.when(kept, F.col("doc_id")).otherwise(new_id)
    return docs.join(shared, "doc_id", "left").withColumn("doc_id", own_id).select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill in missing language labels; drop only texts that are null or have no letter.

    No language is rejected and given labels stay. If no document has a label,
    there is nothing to learn from and labels stay null. Texts without an id, and
    further texts of a repeated id, get an id of their own here; the later stages
    rely on that.
    """
    docs = _one_text_per_id(docs)
    found = write_table(
        predict_languages(docs, fit_language_model(docs)), new_run_dir(spark, "languages")
    )
    found = found.dropDuplicates(["doc_id"]).filter(~F.col("lang_pred").eqNullSafe(UNDETERMINED))
    columns = [F.coalesce("lang", "lang_pred").alias(c) if c == "lang" else c for c in docs.columns]
    return docs.join(found.select("doc_id", "lang_pred"), "doc_id").select(columns)


def join_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Of rows that repeat both id and text, one is kept.
    """
    found = similar_documents(docs, words=5, percent=80)
    return _without(docs, found.filter("component_id != doc_id")).dropDuplicates(["doc_id"])


def remove_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop what is left empty."""
    left = remove_repeated_passages(docs, window=50).filter("n_removed = 0 or n_removed < n_words")
    left = left.select("doc_id", "text").withColumn("n_chars", F.length("text").cast("long"))
    rest = docs.drop("text", "n_chars")
    return rest.join(left, "doc_id").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Items under ``LEAK_WORDS`` words are everyday phrases: documents may contain them.
    """
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = find_contamination(docs, benchmark)
    return _without(docs, found.filter(F.col("item_words") >= LEAK_WORDS))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left and pack it into training sequences."""
    return pack_documents(docs, TextEncoder.default_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", join_near_copies),
    ("substring dedup", remove_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed pieces of the documents that pass all stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
