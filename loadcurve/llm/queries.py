"""The operators of this package applied to the standard tables.

Each function takes (spark, base_dir) and reads ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import contamination, hosts, jaccard, language, likelihood, lines, markup, packing, shards, vectors

# Sites whose pages are allowed or blocked whatever their reputation.
LISTED_SITES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    found = markup.main_text(_read(spark, base_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, from which items, and whether that is too much."""
    found = contamination.contamination(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without lines that repeat or nearly repeat earlier ones, and how many these are."""
    found = lines.drop_repeated_lines(_read(spark, base_dir, "documents"))
    return found.select("doc_id", "text", "n_lines", "n_repeated", "n_dropped")


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors and the one kept of each."""
    return vectors.similar_vectors(_read(spark, base_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def packed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training windows."""
    return packing.pack(_read(spark, base_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by its word n-grams."""
    found = jaccard.ngram_groups(_read(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, good) of pages whose document has a label; a page's url names its document's number.

    Good documents are of quality 1 and not toxic.
    """
    number = F.regexp_extract(hosts.url_path("url"), r"/(\d{1,18})(?:[./]|$)", 1)
    named = pages.select(hosts.url_host("url").alias("host"), F.when(number != "", number).cast("long").alias("doc_id"))
    return named.join(labels.select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good")), "doc_id").select("host", "good")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every page is allowed, by listed sites or else its host's reputation."""
    pages = _read(spark, base_dir, "pages").select("page_id", "url")
    reputation = hosts.host_reputation(labelled_pages(pages, _read(spark, base_dir, "labels")))
    return hosts.judge_urls(pages, reputation, LISTED_SITES).select("page_id", "host", "path", "rule", "verdict", "good_share")


def curve_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document lies in shards written along a Hilbert curve through language, source and length."""
    written = shards.write_shards(_read(spark, base_dir, "documents"), new_run_dir(spark, "document-shards"),
                                  ["lang", "source", "n_chars"], ["doc_id"])
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones; ``held_out`` marks the others."""
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 3 == 1
    docs = _read(spark, base_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out)
    model = language.train(docs.where("not held_out"))
    found = language.predict(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document's words are given the words around them, by a model of the corpus itself."""
    docs = _read(spark, base_dir, "documents")
    return likelihood.score(docs, likelihood.train(docs)).withColumnRenamed("id", "doc_id")
