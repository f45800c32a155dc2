"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key, the signs of its projections on random directions
as one bit string. In the order of these keys near vectors tend to be neighbours, so
each vector is compared with the next few only. Passes with other directions find
pairs that one pass keeps apart; their least number follows from the number of vectors
and the share of pairs that must be found. All passes of a round are sorted in one
shuffle. Where many vectors lie close together without being duplicates, neighbours
are further apart, so rounds go on until one finds nothing new.

Verified pairs join vectors into components. Within these, links are then counted in
full: vectors within half the allowed angle of the component's centre are all linked
with each other, and only the others are compared with every member, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from .components import connected_components, forest

COSINE = 0.95
NEIGHBOURS = 64
# Share of pairs at the least cosine that the passes find.
FOUND = 0.999
# Rounds that the least number of passes is dealt to.
ROUNDS = 2
# Vectors that are compared with all members of their component at once.
BLOCK = 512


def passes_for(n: int, cosine: float = COSINE, neighbours: int = NEIGHBOURS, found: float = FOUND) -> int:
    """Passes needed to find this share of pairs among ``n`` evenly spread vectors."""
    bits = max(0.0, math.log2(max(1, n) / neighbours)) + 1
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - found) / math.log(1 - together))) if together < 1 else 1


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for x in column), np.float64).reshape(len(column), -1)


def _unit(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, row, unit): the id, a hash of id and vector, and the vector at length one; null where it links with nothing."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units: list[bytes | None] = []
            for value in batch.column(2):
                unit = None
                if value.is_valid and len(value.values) and not value.values.null_count:
                    x = value.values.to_numpy().astype(np.float64)
                    largest = np.abs(x).max()
                    if np.isfinite(largest) and largest > 0:
                        x = x / largest
                        unit = (x / math.sqrt(x @ x)).tobytes()
                units.append(unit)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(units, pa.binary())], ["id", "row", "unit"])

    return vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, vector_col).alias("row"), vector_col).mapInArrow(
        scale, "id long, row long, unit binary")


def _neighbour_links(units: DataFrame, passes: int, cosine: float, neighbours: int, seed: int) -> DataFrame:
    """(a, b) links found between neighbours in any pass, thinned to those that join different groups."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = (np.uint64(1) << np.arange(63, dtype=np.uint64)[::-1])
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            for number in range(passes):
                directions = np.random.default_rng((seed, number, x.shape[1])).normal(size=(x.shape[1], 63))
                key = ((x @ directions > 0) * weights).sum(axis=1, dtype=np.uint64).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), number, np.int32)), pa.array(key), *batch.columns], ["number", "key", "row", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, units, number = np.zeros(0, np.int64), None, np.zeros(0, np.int32)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(2))
            seen = len(rows)
            rows = np.concatenate((rows, batch.column(1).to_numpy()))
            number = np.concatenate((number, batch.column(0).to_numpy()))
            units = x if units is None else np.concatenate((units, x))
            a, b = [], []
            for step in range(1, min(neighbours, len(rows) - 1) + 1):
                first = max(0, seen - step)
                near = np.einsum("ij,ij->i", units[first:-step], units[first + step:]) >= cosine
                at = first + np.flatnonzero(near & (number[first:-step] == number[first + step:]))
                a.append(rows[at])
                b.append(rows[at + step])
            if a:
                child, root = forest(np.concatenate(a), np.concatenate(b))
                yield pa.RecordBatch.from_arrays([pa.array(child), pa.array(root)], ["a", "b"])
            rows, units, number = rows[-neighbours:], units[-neighbours:], number[-neighbours:]

    sized = units.select("row", "unit").mapInArrow(keys, "number int, key long, row long, unit binary")
    ordered = sized.repartitionByRange("number", "key", "row").sortWithinPartitions("number", "key", "row")
    return ordered.select("number", "row", "unit").mapInArrow(compare, "a long, b long")


def _link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """(row, n_links) within components; ``members`` has (component, row, unit)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                groups, at = np.unique(batch.column(0).to_numpy(), return_inverse=True)
                x = _matrix(batch.column(1))
                total = np.zeros((len(groups), x.shape[1]))
                np.add.at(total, at, x)
                yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array([row.tobytes() for row in total])], ["component", "total"])

    def add(parts: pa.Table) -> pa.Table:
        total = _matrix(parts["total"].combine_chunks()).sum(axis=0)
        return pa.table({"component": parts["component"][:1], "centre": pa.array([(total / max(1e-300, math.sqrt(total @ total))).tobytes()])})

    half = math.sqrt((1 + cosine) / 2) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                inside = np.einsum("ij,ij->i", _matrix(batch.column(2)), _matrix(batch.column(3))) >= half
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(inside)], ["component", "row", "unit", "inside"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, extra = [], []
            for row, unit, inside, others, block in zip(*(batch.column(k) for k in range(5))):
                x = np.frombuffer(unit.as_buffer(), np.float64)
                near = _matrix(block.values) @ x >= cosine
                near &= others.values.to_numpy() != row.as_py()
                rows.append(row.as_py())
                extra.append(int(near.sum()))
                if inside.as_py():  # the members outside learn of this one here too
                    rows += others.values.to_numpy()[near].tolist()
                    extra += [1] * int(near.sum())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(extra, pa.int64())], ["row", "extra"])

    centres = members.select("component", "unit").mapInArrow(partial, "component long, total binary").groupBy("component").applyInArrow(
        add, "component long, centre binary")
    placed = stage_table(members.join(centres, "component").select("component", "row", "unit", "centre").mapInArrow(
        place, "component long, row long, unit binary, inside boolean"), "vector-members")
    core = placed.where("inside").groupBy("component").agg((F.count("*") - 1).alias("core"))
    outside = placed.where("not inside")
    blocks = outside.groupBy("component").count().select("component", F.expr(f"1 + count div {BLOCK}").alias("blocks"))
    blocks = outside.join(blocks, "component").groupBy("component", F.expr("pmod(hash(row), blocks)").alias("block")).agg(
        F.collect_list(F.struct("row", "unit")).alias("others"))
    compared = placed.join(blocks, "component").select("row", "unit", "inside", "others.row", "others.unit").toDF("row", "unit", "inside", "others", "block")
    extra = compared.mapInArrow(count, "row long, extra long").groupBy("row").agg(F.sum("extra").alias("extra"))
    return placed.join(core, "component", "left").join(extra, "row", "left").select(
        "row", (F.expr("if(inside, core, 0)") + F.coalesce("extra", F.lit(0))).alias("n_links"))


def _groups(units: DataFrame, passes: int, cosine: float, neighbours: int, seed: int) -> DataFrame:
    """(node, component) of all linked vectors, by as many rounds of passes as find new links."""
    groups, number = None, 0
    while True:
        links = _neighbour_links(units, passes, cosine, neighbours, seed + number)
        number += 1
        if groups is not None:
            for side in "ab":
                known = groups.select(F.col("node").alias(side), F.col("component").alias("_known"))
                links = links.join(known, side, "left").withColumn(side, F.coalesce("_known", side)).drop("_known")
            links = links.where("a != b")
        links = stage_table(links.select("a", "b"), "vector-links")
        if groups is not None:
            if links.isEmpty():
                if number >= ROUNDS:
                    return groups
                continue
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = stage_table(connected_components(links, "a", "b"), "vector-groups")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
                    neighbours: int = NEIGHBOURS, found: float = FOUND, seed: int = 11) -> DataFrame:
    """(id, n_links, component_id, kept) of every row of ``vectors``.

    Vectors link when their cosine is at least ``cosine``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the row that has it. An empty table gives no rows. Null, empty and zero vectors and those with null or
    non-finite components link with nothing. Rows that repeat both id and vector are one
    vector; vectors must have equally many components. Other columns are ignored.
    """
    units = stage_table(_unit(vectors, id_col, vector_col), "unit-vectors")
    valid = units.where("unit is not null").dropDuplicates(["row"])
    passes = math.ceil(passes_for(units.count(), cosine, neighbours, found) / ROUNDS)
    groups = _groups(valid, passes, cosine, neighbours, seed)
    members = valid.join(groups.withColumnRenamed("node", "row"), "row")
    ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    counts = _link_counts(members.select("component", "row", "unit"), cosine)
    known = groups.join(ids, "component").select(F.col("node").alias("row"), "component_id").join(counts, "row", "left")
    result = units.select("id", "row").join(known, "row", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
