"""Grouping spelling variants, by the sorted rotations of a permuterm index.

A word ends in a mark and is turned until each of its letters has once been last:
``cat$`` gives ``at$c``, ``t$ca`` and ``$cat``. Words that differ in that last letter only
share all before it, and a word that lacks the letter is the whole of it. So the sorted
rotations are scanned group by group, each holding the words that agree but for one
letter at one place: at most one per letter of the alphabet, and one without.

No pairs are written. Every word takes from a group how many others it holds and the
most frequent of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
# A word's standard form is at least so many times as frequent.
FORM_RATIO = 2
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 18
# Longer beginnings are told apart by a digest, so that long words make no long rows.
SPELLED_OUT = 48

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of all words of all texts, with A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            lower: Counter[str] = Counter()
            for word, n in counts.items():
                lower[word.translate(_LOWER)] += n
            counts.clear()
            return pa.record_batch([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall(text.as_py() or ""))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
        yield counted()

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(rank, n_near, best): how many words are one edit away from each word that has any, and their least rank.

    ``words`` has distinct (rank, word). An edit inserts, deletes or replaces one letter.
    """
    # ``at`` letters are moved behind the mark; the next one is last, or there is none in its place.
    turned = words.select("rank", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")).select(
        "rank", "word", "at", F.explode(F.when(F.col("at") < F.length("word"), F.array(F.lit(True), F.lit(False))).otherwise(
            F.array(F.lit(False)))).alias("cut"))
    shared = F.concat(F.expr("substring(word, at + 1 + int(cut))"), F.lit("$"), F.expr("substring(word, 1, at)"))
    # Deleting any letter of a run like "ss" gives the same word; the first one counts.
    first = F.expr("cut and (at = 0 or substring(word, at, 1) != substring(word, at + 1, 1))")
    spots = turned.select("rank", "cut", first.alias("first"), shared.alias("shared"))
    spots = spots.withColumn("shared", F.when(F.length("shared") <= SPELLED_OUT, F.col("shared")).otherwise(F.sha2("shared", 256)))
    group = Window.partitionBy("shared").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = spots.select(
        "rank", "cut", "first", F.count_if("cut").over(group).alias("cuts"), F.count_if("first").over(group).alias("firsts"),
        F.count_if(~F.col("cut")).over(group).alias("wholes"), F.first("rank").over(group).alias("best"),
        F.nth_value("rank", 2).over(group).alias("second")).where("second is not null")
    return met.groupBy("rank").agg(
        F.sum(F.expr("if(cut, cuts - 1 + if(first, wholes, 0), firsts)")).alias("n_near"),
        F.min(F.expr("if(rank = best, second, best)")).alias("best"))


def _roots(steps: DataFrame) -> DataFrame:
    """(rank, root): where each chain of (rank, form) steps ends. Every round doubles the length of all jumps."""
    jumps = steps.select("rank", F.col("form").alias("root"))
    while True:
        further = jumps.select(F.col("rank").alias("root"), F.col("root").alias("beyond"))
        jumps = stage_table(jumps.join(further, "root", "left").select("rank", F.coalesce("beyond", "root").alias("root"), "beyond"), "word-roots")
        if jumps.where("beyond is not null").isEmpty():
            return jumps.select("rank", "root")
        jumps = jumps.drop("beyond")


def spelling_groups(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                    form_ratio: int = FORM_RATIO) -> DataFrame:
    """Every frequent word of all texts with its standard form: word, form, root, n, n_near, form_n.

    Words are runs of letters up to U+00FF, with A-Z lower-cased, of at least ``min_letters``
    letters and ``min_count`` occurrences (``n``). ``n_near`` others are one edit away. The most
    frequent of these, of equals the first in code-point order, is the word's ``form`` if it
    is at least ``form_ratio`` times as frequent, and else null. ``root`` is the form of the
    form and so on, the word itself if it has none. Null and empty texts have no words;
    repeated rows count each time; other columns are not read. A word's cost grows with the
    square of its length, its rows only with its length.
    """
    words = word_counts(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    # The most frequent word has the least rank, so that words are compared by numbers.
    words = stage_table(words.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("rank"), "word", "n"), "words")
    near = words.join(near_words(words), "rank", "left")
    forms = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near.join(forms, "best", "left").withColumn("kept", F.coalesce(F.col("form_n") >= form_ratio * F.col("n"), F.lit(False)))
    near = stage_table(near.select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                   *(F.when(F.col("kept"), F.col(name)).alias(name) for name in ("best", "form", "form_n"))), "near-words")
    roots = _roots(near.where("best is not null").select("rank", F.col("best").alias("form")))
    roots = roots.join(words.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root")
    return near.join(roots.select("rank", "root_word"), "rank", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
