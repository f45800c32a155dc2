"""Scoring texts by masked pseudo-likelihood under a bidirectional window network.

The network sees the words on both sides of a masked one and predicts it. Summed over
all words of a text, these conditional log-probabilities are its score: fluent text
of the corpus' own kind scores high for its length, noise scores low.

* Word counts cover the whole corpus. The most frequent words have vectors of their
  own, the rest share some by hash. Words are cut by frequency into classes; the
  network predicts the class, and a word's share of its class does the rest, so that
  a prediction costs as much for large vocabularies as for small ones. The counts of
  all words stay in a table, from which rarer words take their shares by a join.
* Each round masks another share of the words, and together the rounds mask every word
  once. Every partition trains on those of all its texts, starting from the same weights; the average of the results, weighted by words, starts the next round.
  Only weights are shuffled, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir, stage_table
from .components import join_small
from .shingles import chunks, mix, text_column, word_hashes

VOCABULARY = 8192
SHARED_VECTORS = 1024
CLASSES = 64
DIMENSIONS = 32
# Words on each side that the network sees.
REACH = 2
ROUNDS = 2
_BATCH = 2048
_WEIGHTS_PER_ROW = 1 << 15


@dataclass
class WindowModel:
    """Vocabulary with each word's class and share of it, and the network's weights.

    ``weights`` holds, one after the other, the vectors of words before and after the
    masked one, the output layer and its bias. ``counts`` is the path of a table with the
    count of every word; those without a vector of their own, the last class, occur
    ``rest`` times in all.
    """

    words: np.ndarray
    kind: np.ndarray
    log_share: np.ndarray
    weights: np.ndarray
    counts: str
    rest: int
    dimensions: int = DIMENSIONS

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views on the weights: before, after, output and bias."""
        slots, d, classes = len(self.words) + SHARED_VECTORS + 1, self.dimensions, int(self.kind.max()) + 1
        cuts = np.cumsum([slots * d, slots * d, d * classes])
        before, after, output, bias = np.split(self.weights, cuts)
        return before.reshape(slots, d), after.reshape(slots, d), output.reshape(d, classes), bias

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's vector: its own, or one shared by hash."""
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        return np.where(known, at, len(self.words) + (hashes % np.uint64(SHARED_VECTORS)).astype(np.int64))


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, row bounds) of runs of texts."""
    data, start, end = text_column(column)
    for first, last in chunks(start, end):
        lengths = end[first:last] - start[first:last]
        padded = np.full(int(lengths.sum()) + len(lengths), 32, dtype=np.uint8)
        padded[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = data[start[first]:end[last - 1]]
        hashes, begin = word_hashes(padded)
        yield first, hashes, np.searchsorted(begin, np.concatenate(([0], np.cumsum(lengths + 1))))


def _contexts(model: WindowModel, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Slots with the border mark between texts; a text's word ``i`` is at ``i + REACH * (text + 1)``."""
    border = len(model.words) + SHARED_VECTORS
    padded = np.full(len(slots) + REACH * len(bounds), border, dtype=np.int64)
    padded[_at(bounds)] = slots
    return padded


def _at(bounds: np.ndarray) -> np.ndarray:
    return np.arange(bounds[-1]) + REACH * (1 + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))


def _hidden(before: np.ndarray, after: np.ndarray, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = before.take(padded[at - 1], axis=0, mode="clip")
    total += after.take(padded[at + 1], axis=0, mode="clip")
    for step in range(2, REACH + 1):
        total += before.take(padded[at - step], axis=0, mode="clip")
        total += after.take(padded[at + step], axis=0, mode="clip")
    return np.tanh(total, out=total)


def _vocabulary(docs: DataFrame, size: int, classes: int) -> WindowModel:
    """Count all words of the corpus and start a network for the ``size`` most frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes for _, hashes, _ in _texts(batch.column(0))]
            words, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    path = new_run_dir(docs.sparkSession, "word-counts")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.schema(counts.schema).parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "word").limit(size).collect()
    words, n = np.array([r["word"] for r in top], np.int64).view(np.uint64), np.array([r["n"] for r in top], np.int64)
    # Classes hold about equal sums of root counts: single frequent words, many rare ones.
    root = np.sqrt(n)
    kind = np.minimum((np.cumsum(root) - root) / max(1, root.sum()) * (classes - 1), classes - 2).astype(np.int64)
    sums = np.bincount(kind, n, classes)
    rest = total - int(n.sum())
    share = np.log(n / sums[kind])
    order = np.argsort(words)
    # The last class is that of all other words, whose shares are in the table.
    kind, share = np.append(kind[order], classes - 1), np.append(share[order], 0.0)
    slots = len(words) + SHARED_VECTORS + 1
    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.1, 2 * slots * DIMENSIONS)
    known = np.append(sums[:-1], max(1, rest))
    bias = np.log((known + 1) / (known + 1).sum())
    return WindowModel(words[order], kind, share, np.concatenate((vectors, np.zeros(DIMENSIONS * classes), bias)).astype(np.float32), path, rest)


def _turns(hashes: np.ndarray, bounds: np.ndarray, rounds: int) -> np.ndarray:
    """The round in which each word is masked, the same however texts are put together."""
    sums, lengths = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes))), np.diff(bounds)
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], lengths)
    return (mix(np.repeat(sums[bounds[1:]] - sums[bounds[:-1]], lengths) + place.astype(np.uint64)) % np.uint64(rounds)).astype(np.int64)


def _train_round(docs: DataFrame, model: WindowModel, number: int, rounds: int, rate: float) -> WindowModel:
    """One pass of every partition over masked words of its texts; returns the averaged network."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        model = replace(start, weights=start.weights.copy())
        before, after, output, bias = model.layers()
        seen = 0
        for batch in batches:
            for _, hashes, bounds in _texts(batch.column(0)):
                slots = model.slots(hashes)
                padded, at = _contexts(model, slots, bounds), _at(bounds)
                random = np.random.default_rng((number, len(hashes)))
                chosen = np.flatnonzero(_turns(hashes, bounds, rounds) == number)
                seen += len(chosen)
                random.shuffle(chosen)
                for first in range(0, len(chosen), _BATCH):
                    word = chosen[first:first + _BATCH]
                    place = at[word]
                    hidden = _hidden(before, after, padded, place)
                    logits = hidden @ output + bias
                    error = np.exp(logits - logits.max(axis=1, keepdims=True))
                    error /= error.sum(axis=1, keepdims=True)
                    error[np.arange(len(word)), model.kind[np.minimum(slots[word], len(model.words))]] -= 1
                    back = (error @ output.T) * (1 - hidden * hidden) * np.float32(rate)
                    scale = np.float32(rate / len(word) * 16)
                    output -= scale * (hidden.T @ error)
                    bias -= scale * error.sum(axis=0)
                    for step in range(1, REACH + 1):
                        np.subtract.at(before, padded[place - step], back)
                        np.subtract.at(after, padded[place + step], back)
        if seen:
            for block, first in enumerate(range(0, len(model.weights), _WEIGHTS_PER_ROW)):
                part = model.weights[first:first + _WEIGHTS_PER_ROW]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([seen]), pa.array([part.tobytes()])], ["block", "seen", "part"])

    def average(parts: pa.Table) -> pa.Table:
        total, seen = 0.0, 0
        for n, part in zip(parts["seen"].to_pylist(), parts["part"]):
            total, seen = total + n * np.frombuffer(part.as_buffer(), np.float32).astype(np.float64), seen + n
        return pa.table({"block": parts["block"][:1], "seen": pa.array([seen]), "part": pa.array([(total / seen).astype(np.float32).tobytes()])})

    schema = "block long, seen long, part binary"
    weights = model.weights.copy()
    for row in docs.select("text").mapInArrow(learn, schema).groupBy("block").applyInArrow(average, schema).collect():
        first = row["block"] * _WEIGHTS_PER_ROW
        weights[first:first + len(row["part"]) // 4] = np.frombuffer(row["part"], np.float32)
    return replace(model, weights=weights)


def train(docs: DataFrame, text_col: str = "text", vocabulary: int = VOCABULARY, classes: int = CLASSES, rounds: int = ROUNDS,
          rate: float = 0.05) -> WindowModel:
    """Learn from all texts of ``docs``. Null and blank texts have no words and teach nothing."""
    docs = docs.select(F.col(text_col).alias("text"))
    model = _vocabulary(docs, vocabulary, classes)
    for number in range(rounds):
        model = _train_round(docs, model, number, rounds, rate / (1 + number))
    return model


def score(docs: DataFrame, model: WindowModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, log_likelihood, per_word) of every row of ``docs``.

    ``log_likelihood`` sums the natural logarithms of each word's probability given
    the words around it; ``per_word`` is its mean, null for texts without words. A word
    that the corpus lacks counts like one that occurs once. Rows that repeat an id are
    scored one by one. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        before, after, output, bias = model.layers()
        for batch in batches:
            n, total = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            rare, times, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(batch) + 1, np.int32)
            for row, hashes, bounds in _texts(batch.column(1)):
                slots = model.slots(hashes)
                padded, at = _contexts(model, slots, bounds), _at(bounds)
                word = np.minimum(slots, len(model.words))
                kind, log = model.kind[word], model.log_share[word].copy()
                for first in range(0, len(slots), _BATCH):
                    part = slice(first, first + _BATCH)
                    logits = _hidden(before, after, padded, at[part]) @ output
                    logits += bias
                    chosen = logits[np.arange(len(logits)), kind[part]]
                    # Scores stay far from the limits of exp: hidden values are within -1 and 1.
                    log[part] += chosen - np.log(np.exp(logits, out=logits).sum(axis=1))
                other = np.flatnonzero(word == len(model.words))
                owner, values = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[other], hashes[other].view(np.int64)
                order = np.lexsort((values, owner))
                owner, values = owner[order], values[order]
                new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])))[:len(values)])
                rare.append(values[new])
                times.append(np.diff(np.append(new, len(values))))
                held[row + 1:row + len(bounds)] = np.bincount(owner[new], minlength=len(bounds) - 1)
                sums = np.concatenate(([0.0], np.cumsum(log)))
                n[row:row + len(bounds) - 1], total[row:row + len(bounds) - 1] = np.diff(bounds), np.diff(sums[bounds])
            ends = pa.array(np.cumsum(held, dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (rare, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(total), *lists], ["id", "n_words", "known", "rare", "times"])

    scored = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        apply, "id long, n_words long, known double, rare array<long>, times array<long>")
    # Rows are numbered before they are stored, so the numbers hold for both sides of the join.
    scored = stage_table(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    words = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    counts = docs.sparkSession.read.schema("word long, n long").parquet(model.counts)
    shares = join_small(words, counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log(F.coalesce("n", F.lit(1)) / F.lit(model.rest + 1))).alias("shares"))
    scored = scored.select("row", "id", "n_words", "known").join(shares, "row", "left").select(
        "id", "n_words", (F.col("known") + F.coalesce("shares", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("per_word", F.expr("if(n_words = 0, null, log_likelihood / n_words)"))
