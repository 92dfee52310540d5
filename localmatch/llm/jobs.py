"""Runnable corpus jobs: each takes (spark, tables_dir) and returns a DataFrame.

They apply the operators of this package to the tables ``documents``,
``embeddings``, ``pages``, ``labels``, ``benchmark`` and ``conversations`` and
return ids with counts and digests of what the operators produce, so results
can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from localmatch.llm.centroids import cluster_vectors, describe_clusters
from localmatch.llm.chat_format import format_conversations, read_formatted
from localmatch.llm.decontaminate import find_contamination
from localmatch.llm.encoding import TextEncoder
from localmatch.llm.importance import resample
from localmatch.llm.language_id import fit_language_model, predict_languages
from localmatch.llm.nearest import NearestIndex, usable_vectors
from localmatch.llm.ngram_join import similar_documents
from localmatch.llm.packing import pack_documents
from localmatch.llm.personal_data import KINDS, find_personal_data
from localmatch.llm.phrase_dedup import remove_repeated_bytes
from localmatch.llm.substring_dedup import remove_repeated_passages
from localmatch.llm.token_blocks import read_token_blocks, write_token_blocks
from localmatch.llm.url_filter import judge_urls
from localmatch.sources.store import new_run_dir, write_table
from localmatch.sources.tables import table_path

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    index = NearestIndex(vectors, "vec_id", "embedding")
    queries = usable_vectors(vectors, "vec_id", "embedding").filter("id % 100 = 0")
    return index.search(queries, k=10)


def token_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token blocks and check what is read back."""
    path = new_run_dir(spark, "token-blocks")
    docs = _table(spark, tables_dir, "documents")
    write_token_blocks(docs, path, TextEncoder.default_path("byte_bpe_50k.json"), end_id=0)
    return read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all pages. A page's address ends with the id of its labelled document."""
    pages = _table(spark, tables_dir, "pages")
    bad = F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int"))
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(bad.alias("bad"))
    number = F.regexp_extract("url", r"/(\d+)(?:\.html)?/?(?:[?#]|$)", 1)
    labelled = pages.select("url", number.try_cast("long").alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, labelled.select("url", "bad"), URL_RULES)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never used for fitting."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of them stays out of the fitting."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def substring_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-word passages that an earlier document has."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"), window=50)
    blank = r"[\x20\x09-\x0D]+"
    words = F.btrim(F.regexp_replace("text", blank, " "), F.lit(" "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def chat_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format conversations, write them, and describe what is read back."""
    path = TextEncoder.default_path("byte_bpe_50k.json")
    formatted = write_table(format_conversations(conversations, path), new_run_dir(spark, "chat"))
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read_formatted(formatted, path).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    path = TextEncoder.default_path("word_bpe_49k.json")
    pieces = pack_documents(_table(spark, tables_dir, "documents"), path, end_id=2)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def phrase_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 100-byte stretches that occurred earlier in the corpus."""
    left = remove_repeated_bytes(_table(spark, tables_dir, "documents"), length=100)
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def ngram_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of four-word n-grams are at least 85 % alike."""
    found = similar_documents(_table(spark, tables_dir, "documents"), words=4, percent=85)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def centroid_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all vectors around sixteen centroids."""
    found = cluster_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return describe_clusters(found).select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
    )


def importance_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the corpus that resembles the benchmark texts most."""
    drawn = resample(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: strict finds by kind, and all spans."""
    kind = F.array(*map(F.lit, KINDS))
    text = lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["end"])
    joined = lambda spans: F.array_join(F.transform(spans, text), ",")
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return find_personal_data(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(count(i).alias(f"n_{name}") for i, name in enumerate(KINDS)),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
