"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of learned vectors of its hashed character runs, within words
and across their borders; a linear layer turns it into one score per language. Both
are trained by stochastic gradient descent on a bounded sample of labelled texts. As
the scores are linear in the average, each run's vector is folded into its score per
language, and predicting a text only averages these.

The part of the sample left out of training sets a temperature that makes the
probabilities match the share of right answers, and the level below which a
prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import text_column

UNKNOWN = "und"
RUNS = (2, 3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 16
# Texts per language that the model learns from, about; the sample is all that reaches the driver.
TEXTS_PER_LANGUAGE = 1000
# Share of right predictions on left-out texts that the rejection level may cost.
REJECTED_SHARE = 0.001

# Bytes other than letters count as a space; A-Z as a-z.
_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Scores per hashed run and language, and how to read them."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0


def _features(data: np.ndarray) -> np.ndarray:
    """Buckets of all character runs of one text's bytes."""
    data = _FOLD[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    data = data[keep].astype(np.uint32)
    found = []
    for run in RUNS:
        if len(data) >= run:
            code = np.full(len(data) - run + 1, run, dtype=np.uint32)
            for k in range(run):
                code = code * np.uint32(0x01000193) ^ data[k:len(data) - run + 1 + k]
            found.append((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], dimensions: int = DIMENSIONS, epochs: int = 4, rate: float = 2.0,
        rejected_share: float = REJECTED_SHARE, seed: int = 7) -> LanguageModel:
    """Train on labelled texts; every fifth is left out to calibrate the model."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels], dtype=np.int64)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    bags = []
    for text in texts:
        runs, counts = np.unique(_features(np.frombuffer(text.encode(), np.uint8)), return_counts=True)
        bags.append((runs, (counts / max(1, counts.sum())).astype(np.float32)))
    usable = np.array([i for i, (runs, _) in enumerate(bags) if len(runs)], dtype=np.int64)
    held = usable[::5]
    learned = np.setdiff1d(usable, held) if len(usable) > 20 else usable
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learned):
            runs, share = bags[i]
            mean = share @ vectors[runs]
            error = _softmax(mean @ output + bias)
            error[target[i]] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            vectors[runs] -= (step * len(runs) ** 0.5) * share[:, None] * back
    model = LanguageModel(languages, vectors @ output, bias)
    if len(held) and len(languages) > 1:
        logits = np.array([bags[i][1] @ model.scores[bags[i][0]] + bias for i in held])
        heats = np.geomspace(0.5, 20, 60)
        losses = [-np.log(_softmax(logits / heat)[np.arange(len(held)), target[held]] + 1e-12).mean() for heat in heats]
        model.temperature = float(heats[int(np.argmin(losses))])
        sure = _softmax(logits / model.temperature)
        right = sure.argmax(axis=1) == target[held]
        if right.any():
            # Texts half as certain as the least certain right answers are still accepted.
            low = float(np.quantile(sure.max(axis=1)[right], rejected_share))
            model.reject_below = max(1 / len(languages), low / 2)
    return model


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``texts_per_language`` whole texts of each language, chosen by the texts' hash.

    Copies of a text count once. Rows with a null text or language are passed over. Without any labelled text,
    the model knows no language and predicts ``und``.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    different = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {row["lang"]: row["count"] for row in different.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)
    rows = chosen.distinct().collect()
    rows.sort(key=lambda row: (row["text"], row["lang"]))
    return fit([row["text"] for row in rows], [row["lang"] for row in rows])


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``.

    A null text or one without a letter is ``und`` with score 0 and is rejected. Other
    texts always get a learned language; those below the model's level are marked as
    rejected. Columns of ``docs`` called like an added one are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    names, at = docs.columns, docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        by_language = np.ascontiguousarray(model.scores.T)
        for batch in batches:
            column = batch.column(at)
            data, start, end = text_column(column)
            langs, scores, rejected = [], [], []
            for row in range(len(column)):
                lang, score = UNKNOWN, 0.0
                runs = _features(data[start[row]:end[row]]) if model.languages else ()
                if len(runs) and any(map(str.isalpha, column[row].as_py())):
                    total = np.array([np.take(x, runs).sum(dtype=np.float64) for x in by_language])
                    sure = _softmax((total / len(runs) + model.bias) / model.temperature)
                    lang, score = model.languages[int(sure.argmax())], float(sure.max())
                langs.append(lang)
                scores.append(score)
                rejected.append(lang == UNKNOWN or score < model.reject_below)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                                             [*names, "lang_pred", "lang_score", "lang_rejected"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
                           T.StructField("lang_rejected", T.BooleanType())])
    return docs.mapInArrow(apply, schema)
