"""From raw documents to packed training windows, in stages.

Each stage takes (spark, docs, base_dir) and all documents that the one before kept.
What it returns is written as Parquet and read again, so a lost executor never
repeats an earlier stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import contamination, jaccard, language, lines, packing
from loadcurve.session import new_run_dir, stage_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; text without letters or like none of them goes."""
    found = language.predict(docs, language.train(docs))
    return found.where("not lang_rejected").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has; ``n_chars`` follows the text."""
    found = lines.drop_repeated_lines(docs).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def _keep(docs: DataFrame, fingers: DataFrame, how: str) -> DataFrame:
    """Rows whose hash of id and text is among ``fingers``, or with ``left_anti`` is not."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("finger"))
    return rows.join(fingers.select("finger"), "finger", how).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of near copies, and all others.

    Rows that repeat both id and text, or the text without an id, are copies too. Rows
    without words belong to no group and all stay.
    """
    groups = stage_table(jaccard.ngram_groups(docs).select("finger", "n_shingles", "first"), "near-copies")
    again = groups.where("first and n_shingles > 0").groupBy("finger").count().where("count > 1").select("finger")
    again = stage_table(again, "repeated-rows")
    others = _keep(docs, groups.where("not first").select("finger").unionByName(again), "left_anti")
    hashed = docs.withColumn("_finger", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    one = hashed.join(again.withColumnRenamed("finger", "_finger"), "_finger", "left_semi").dropDuplicates(["_finger"])
    return others.unionByName(one.select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no or hardly any benchmark text."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _keep(docs, contamination.contamination(docs, items).where("contaminated"), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token windows for training, one row per piece of a document."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed windows."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
