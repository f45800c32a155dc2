"""Groups of documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

Rows of the incidence matrix are documents, columns are n-grams, and entry (i, j)
of its product with its own transpose is the overlap of documents i and j. Two
documents reach a similarity only if their overlap reaches a bound given by their
set sizes, so most of the product is never formed:

* Documents with equal sets are one row.
* Columns are ordered from rare to frequent. The first block holds, for each row,
  just enough of its rarest columns that any partner must share one of them; only
  rows that meet in this block can pass.
* There, each column's rows first meet its hub, the row with the most frequent
  content. Bit strings of the rows bound these pairs' overlaps from above; the overlaps
  that may suffice are accumulated over all other columns. Large groups of near copies
  join around their hubs without forming their pairs.
* Where a column still holds rows of several groups, those rows meet each other,
  if it can be the first that they share and short signs do not set them too far apart.
  One minus the similarity is a metric, so the distances to the hub known by then
  rule out more of these pairs before their overlap is accumulated.

A pair is dropped only by a bound, so the groups are those of the whole product.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import small_batches, stage_table
from .components import connected_components, join_small
from .shingles import SHINGLE_WORDS, shingle_sets

SIMILARITY_PERCENT = 80
# Cells of the table of n-gram frequencies that orders the columns. It decides how
# many rows meet in a column, never which documents match.
FREQUENCY_CELLS = 1 << 18
# Rows of one column handled by one task; fuller columns are dealt out in parts.
COLUMN_ROWS = 20_000
# Longs in the short form of a row's sign.
BRIEF_LONGS = 8
# Partners of one row that one task compares with it.
PARTNERS = 1_000


def _cells(grams: np.ndarray, cells: int) -> np.ndarray:
    return (grams & np.uint64(cells - 1)).astype(np.int64)


def _frequencies(docs: DataFrame, size: int, cells: int) -> np.ndarray:
    """How many documents hold an n-gram of each cell; the driver receives one row of ``cells`` counts."""

    step = min(cells, 1 << 14)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            held = [grams for grams in shingle_sets(batch.column(0), size) if len(grams)]
            if held:
                total += np.bincount(_cells(np.concatenate(held), cells), minlength=cells)
        for at in range(0, cells, step):
            if total[at:at + step].any():
                yield pa.record_batch([pa.array([at]), pa.array([total[at:at + step].tobytes()])], ["at", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(step, dtype=np.int64)
        for counts in parts["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"at": parts["at"][:1], "counts": pa.array([total.tobytes()])})

    total = np.zeros(cells, dtype=np.int64)
    schema = "at long, counts binary"
    for row in docs.select("text").mapInArrow(count, schema).groupBy("at").applyInArrow(add, schema).collect():
        total[row["at"]:row["at"] + step] = np.frombuffer(row["counts"], np.int64)
    return total


def _key(grams: np.ndarray, common: int) -> int:
    """A row's key: equal sets have equal keys, and rows with more frequent content have smaller ones."""
    digest = int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little")
    return (63 - common) << 57 | digest >> 7


def _sign(grams: np.ndarray, width: int | None = None) -> bytes:
    """Parities of a set's members by their low bits; unless said otherwise, in at least twice as many bits as members.

    Two sets differ in at least as many members as their parities differ in bits.
    """
    width = width or 1 << max(3, (2 * len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams >> np.uint64(20) & np.uint64(width - 1)).astype(np.int64), minlength=width).astype(np.uint8) & 1).tobytes()


def _most_shared(a: bytes, na: int, b: bytes, nb: int) -> int:
    """An upper bound of the overlap of two sets, from their signs and sizes."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    width = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, width), axis=0) for z in (x, y))
    return min(na, nb, (na + nb - int(np.bitwise_count(x ^ y).sum())) // 2)


def _incidence(docs: DataFrame, size: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """(id, finger, n, key, sign, brief, columns, parts) of each document: its set's size, key and signs, and its first block.

    ``parts`` holds the number of parts that each column is dealt into.
    """
    cells = len(frequency)
    level = np.log2(np.maximum(frequency / max(1.0, float(frequency.mean())), 1)).astype(np.int8)
    shared = docs.sparkSession.sparkContext.broadcast((level, (1 + frequency // COLUMN_ROWS).astype(np.int32)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, parts = shared.value
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for grams in shingle_sets(batch.column(2), size):
                row = (0, None, None, None, None, None)
                if n := len(grams):
                    cell = _cells(grams, cells)
                    levels = level[cell]
                    first = np.argsort(levels, kind="stable")[:n + percent * n // -100 + 1]
                    common = min(63, int(levels.mean() * 4))
                    row = (n, _key(grams, common), _sign(grams), np.frombuffer(_sign(grams, 64 * BRIEF_LONGS), np.int64), grams[first].view(np.int64), parts[cell[first]])
                for values, value in zip(out, row):
                    values.append(value)
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns[:2], *map(pa.array, out, kinds)], ["id", "finger", "n", "key", "sign", "brief", "columns", "parts"])

    return docs.mapInArrow(describe, "id long, finger long, n long, key long, sign binary, brief array<long>, columns array<long>, parts array<int>")


def _bounds(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b, na, nb, overlap) of each pair of keys, with the most that their overlap can be."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = [_most_shared(*x) for x in zip(*(batch.column(k).to_pylist() for k in (4, 2, 5, 3)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(most, pa.int64())], ["a", "b", "na", "nb", "overlap"])

    signs = rows.where("key is not null").select("key", "n", "sign").dropDuplicates(["key"])
    for side in "ab":
        pairs = pairs.join(signs.toDF(side, f"n{side}", f"sign_{side}"), side)
    return pairs.select("a", "b", "na", "nb", "sign_a", "sign_b").mapInArrow(bound, "a long, b long, na long, nb long, overlap long")


def _overlaps(docs: DataFrame, rows: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """(a, b, na, nb, overlap) of each pair of keys, accumulated over all columns.

    Sets take more room than the texts they come from, so texts are moved: each b's to
    where those of its partners are, which are dealt out if they are many.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            found: list[list[int]] = [[], [], [], [], []]
            group, lead, key = (batch.column(k).to_pylist() for k in range(3))
            for at, grams in enumerate(shingle_sets(batch.column(3), size)):
                if lead[at]:
                    current, other = group[at], grams
                elif group[at] == current:
                    shared = len(np.intersect1d(grams, other, assume_unique=True))
                    for values, value in zip(found, (key[at], current, len(grams), len(other), shared)):
                        values.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b", "na", "nb", "overlap"])

    parts = pairs.groupBy("b").agg(F.expr(f"1 + count(*) div {PARTNERS}").alias("parts"))
    members = pairs.join(parts, "b").select(F.col("b").alias("group"), F.expr("pmod(hash(a), parts)").cast("int").alias("part"), F.lit(False).alias("lead"), F.col("a").alias("key"))
    leads = parts.select(F.col("b").alias("group"), F.explode(F.expr("sequence(0, cast(parts as int) - 1)")).alias("part"), F.lit(True).alias("lead"), F.col("b").alias("key"))
    one = rows.groupBy("key").agg(F.min("finger").alias("finger"))
    wanted = stage_table(members.unionByName(leads).join(one, "key"), "partners")
    texts = join_small(docs.select("finger", "text"), wanted, "finger").select("group", "part", "lead", "key", "text")
    dealt = texts.repartition("group", "part").sortWithinPartitions("group", "part", F.desc("lead"))
    return dealt.select("group", "lead", "key", "text").mapInArrow(multiply, "a long, b long, na long, nb long, overlap long").distinct()


def _similar(percent: int):
    return F.col("overlap") * 100 >= percent * (F.col("na") + F.col("nb") - F.col("overlap"))


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                 percent: int = SIMILARITY_PERCENT, cells: int = FREQUENCY_CELLS) -> DataFrame:
    """(id, finger, n_shingles, component_id, first) of every row of ``docs``.

    Rows link when their n-gram sets' overlap is at least ``percent`` of their
    union. ``component_id`` is the smallest id reachable by links; a row without
    words links with nothing. ``finger`` is the hash of id and text, and ``first``
    marks the row that stands for its group: the smallest (id, finger), shared by
    rows that repeat both. Rows with a null id take part; a group of only such rows
    has a null component. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(id_col).cast("long"), text_col).alias("finger"),
                       F.col(text_col).alias("text"))
    with small_batches(docs.sparkSession):
        return _groups(docs, size, percent, cells)


def _groups(docs: DataFrame, size: int, percent: int, cells: int) -> DataFrame:
    """All steps of ``ngram_groups``; those that hand texts to Python are staged, so they have run when it returns."""
    rows = stage_table(_incidence(docs, size, percent, _frequencies(docs, size, cells)), "incidence")

    # First block: columns that hold at least two rows, each with its hub.
    entries = rows.where("key is not null").select("key", "columns", "parts").dropDuplicates(["key"]).select(
        "key", F.posexplode(F.arrays_zip("columns", "parts")).alias("rank", "at")).select(
        "key", "rank", F.col("at.columns").alias("gram"), F.pmod("key", "at.parts").alias("part"), F.col("at.parts").alias("parts"))
    order = Window.partitionBy("gram", "part").orderBy("key")
    entries = entries.select("gram", "key", "rank", "parts", F.lag("key").over(order).alias("before"), F.lead("key").over(order).alias("after"))
    entries = stage_table(entries.where("before is not null or after is not null or parts > 1").select("gram", "key", "rank"), "columns")
    hubs = entries.groupBy("gram").agg(F.min("key").alias("hub"))
    entries = stage_table(entries.join(hubs, "gram"), "columns")
    near = stage_table(entries.where("key != hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct(), "pairs")
    bounds = stage_table(_bounds(rows, near), "bounds")
    known = stage_table(_overlaps(docs, rows, bounds.where(_similar(percent)).select("a", "b"), size), "overlaps")
    groups = stage_table(connected_components(known.where(_similar(percent)), "a", "b"), "groups")

    # Columns that still hold several groups: members outside the hub's group meet the others.
    held = entries.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    mixed = held.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                     F.max(F.when(F.expr("key = hub"), F.col("component"))).alias("main")).where("low < high")
    # The distance to the hub, or the range in which it lies.
    distance = 1 - F.col("overlap") / (F.col("na") + F.col("nb") - F.col("overlap"))
    apart = bounds.withColumn("least", distance).select("a", "b", "na", "least").join(known.select("a", "b", distance.alias("exact")), ["a", "b"], "left").select(
        F.col("a").alias("key"), F.col("b").alias("hub"), F.col("na").alias("n"), F.coalesce("exact", "least").alias("low"), F.coalesce("exact", F.lit(1.0)).alias("high"))
    signs = rows.where("key is not null").select("key", "brief").dropDuplicates(["key"])
    held = stage_table(held.join(mixed.select("gram", "main"), "gram").join(apart, ["key", "hub"]).join(signs, "key").select(
        "gram", "key", "rank", "component", "main", "n", "low", "high", *(F.get("brief", F.lit(k)).alias(f"s{k}") for k in range(BRIEF_LONGS))), "mixed")
    reach = 1 - percent / 100 + 1e-9
    # Members that one of two similar sets may hold and the other not.
    spare = [f"{side} - ({percent} * (x.n + y.n) + {99 + percent}) div {100 + percent}" for side in ("x.n", "y.n")]
    differ = " + ".join(f"bit_count(x.s{k} ^ y.s{k})" for k in range(BRIEF_LONGS))
    more = held.where("component != main").alias("x").join(held.alias("y"), F.expr(
        f"x.gram = y.gram and x.component != y.component and (y.component = y.main or x.key < y.key)"
        f" and x.low - y.high <= {reach} and y.low - x.high <= {reach} and least(x.n, y.n) * 100 >= {percent} * greatest(x.n, y.n)"
        f" and x.rank <= {spare[0]} and y.rank <= {spare[1]} and {differ} <= {spare[0]} + {spare[1]}"))
    more = more.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()
    more = stage_table(_bounds(rows, more).where(_similar(percent)).select("a", "b"), "pairs")
    links = _overlaps(docs, rows, more, size).where(_similar(percent)).select("a", "b")
    groups = connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))), "a", "b")

    joined = rows.select("id", "finger", "n", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "id", "finger", "n", F.coalesce("component", "key").alias("group"))
    least = joined.where("group is not null").groupBy("group").agg(
        F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "finger")).alias("least"))
    return joined.join(least, "group", "left").select(
        "id", "finger", F.col("n").alias("n_shingles"), F.expr("if(group is null, id, component_id)").alias("component_id"),
        F.expr("group is null or (id <=> least.id and finger = least.finger)").alias("first"))
