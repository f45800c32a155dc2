"""Typical daily load shapes: curves grouped by form, whatever their size.

Lloyd's algorithm over a stored table of shapes. The driver holds the centres only: a
pass over the shapes sends back sums per group and task. Passes go on until no shape
is clearly nearer to another group's centre than to its own, so the number of passes
follows from the data. Needs numpy and pyarrow on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.layouts import READINGS_PER_CURVE
from loadcurve.session import stage_table

GROUPS = 6
# How much nearer another centre may be in the end; half of what the result may be off.
TOLERANCE = 0.005


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of 96 numbers as rows; nulls are NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, READINGS_PER_CURVE)


def _distances(shapes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Euclidean distance of every shape (rows) to every centre (columns)."""
    return np.stack([np.sqrt(((shapes - centre) ** 2).sum(axis=1)) for centre in centres], axis=1)


def load_shapes(curves: DataFrame) -> DataFrame:
    """(meter_id, day, shape) of curves with any reading above 0: 96 readings divided by the greatest.

    A missing reading takes the nearest earlier one of its curve, or else the nearest later one.
    """

    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(2))
            known = ~np.isnan(values)
            at = np.where(known, np.arange(READINGS_PER_CURVE), known.argmax(axis=1)[:, None] * ~np.logical_or.accumulate(known, axis=1))
            filled = np.take_along_axis(values, np.maximum.accumulate(at, axis=1), axis=1)
            shapes = filled / filled.max(axis=1, keepdims=True)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(list(shapes), pa.list_(pa.float64()))], names=["meter_id", "day", "shape"])

    used = curves.where(F.exists("values", lambda v: F.coalesce(v > 0, F.lit(False))))
    return used.select("meter_id", "day", "values").mapInArrow(shape, "meter_id string, day date, shape array<double>")


def _draw(shapes: DataFrame, centres: np.ndarray, number: int) -> list[float] | None:
    """A shape unlike all ``centres``, drawn with a chance that grows with its squared distance to them; None if there is none."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0))
            if len(rows):
                weight = _distances(rows, centres).min(axis=1) ** 2 if len(centres) else np.ones(len(rows))
                with np.errstate(divide="ignore"):
                    ticket = np.where(weight > 0, np.log(batch.column(1).to_numpy()) / weight, -np.inf)
                best = int(ticket.argmax())
                yield pa.record_batch([pa.array([ticket[best]]), pa.array([rows[best]], pa.list_(pa.float64()))], names=["ticket", "shape"])

    # A number between 0 and 1/2 from each row's own key makes the draw repeatable.
    chance = (F.pmod(F.xxhash64("meter_id", "day", F.lit(number)), F.lit(1 << 30)) + 1) / F.lit(1 << 31)
    drawn = shapes.select("shape", chance.alias("chance")).mapInArrow(draw, "ticket double, shape array<double>")
    return drawn.where(F.col("ticket") > float("-inf")).agg(F.max_by("shape", F.struct("ticket", "shape"))).first()[0]


def _pass(shapes: DataFrame, before: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """One pass over all shapes, grouped by their nearest centre of ``before``.

    Returns how much nearer another of ``centres`` is at most than a shape's own, and the
    counts and means of the groups that ``centres`` make.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worst, counts, sums = 0.0, np.zeros(len(centres), np.int64), np.zeros(centres.shape)
        for batch in batches:
            rows = _matrix(batch.column(0))
            if len(rows):
                distance = _distances(rows, centres)
                own, nearest = _distances(rows, before).argmin(axis=1), distance.argmin(axis=1)
                worst = max(worst, float((distance[np.arange(len(rows)), own] - distance.min(axis=1)).max()))
                counts += np.bincount(nearest, minlength=len(centres))
                np.add.at(sums, nearest, rows)
        yield pa.record_batch([pa.array([worst] * len(centres)), pa.array(range(len(centres)), pa.int32()), pa.array(counts),
                               pa.array(list(sums), pa.list_(pa.float64()))], names=["worst", "cluster", "n", "sums"])

    parts = shapes.select("shape").mapInArrow(add, "worst double, cluster int, n long, sums array<double>")
    # One row per group and slot comes back, whatever the number of tasks.
    total = parts.select("worst", "cluster", "n", F.posexplode("sums").alias("slot", "sum")).groupBy("cluster", "slot").agg(
        F.max("worst").alias("worst"), F.sum("n").alias("n"), F.sum("sum").alias("sum")).collect()
    counts, means = np.zeros(len(centres), np.int64), np.zeros(centres.shape)
    for row in total:
        counts[row["cluster"]] = row["n"]
        means[row["cluster"], row["slot"]] = row["sum"] / max(row["n"], 1)
    return max((row["worst"] for row in total), default=0.0), counts, means


def typical_shapes(curves: DataFrame, groups: int = GROUPS) -> DataFrame:
    """(meter_id, day, cluster, distance): the typical load shape of each daily curve and how far it is from it.

    Curves are grouped by form: their readings as shares of the greatest. A group's centre
    is the mean of its shapes. There are ``groups`` groups, or one per distinct shape if these
    are fewer, numbered from 0, and none is empty. Curves without a reading above 0 are
    left out.
    """
    shapes = stage_table(load_shapes(curves), "load-shapes")
    centres = np.zeros((0, READINGS_PER_CURVE))
    while len(centres) < groups and (drawn := _draw(shapes, centres, len(centres))) is not None:
        centres = np.vstack([centres, drawn])
    if not len(centres):
        return shapes.selectExpr("meter_id", "day", "0 as cluster", "0D as distance")
    _, counts, means = _pass(shapes, centres, centres)
    worst, passes = np.inf, groups
    while worst > TOLERANCE:
        empty = np.flatnonzero(counts == 0)
        for cluster in empty:
            passes += 1
            means[cluster] = _draw(shapes, np.delete(means, cluster, axis=0), passes)
        worst, counts, further = _pass(shapes, centres, means)
        if worst > TOLERANCE or len(empty):
            worst, centres, means = np.inf, means, further

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(2))
            own = _distances(rows, centres).argmin(axis=1)
            distance = np.sqrt(((rows - means[own]) ** 2).sum(axis=1))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(own, pa.int32()), pa.array(distance)],
                                  names=["meter_id", "day", "cluster", "distance"])

    return shapes.select("meter_id", "day", "shape").mapInArrow(place, "meter_id string, day date, cluster int, distance double")
