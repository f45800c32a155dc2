"""Removing lines that repeat or nearly repeat, by a segment-partition edit join.

Two lines within ``edits`` insertions, deletions and substitutions share one of any
``edits + 1`` segments of the shorter one, shifted by no more than the edits allow.
So every distinct line indexes its own segments under its length, and probes the
segments of lines as long as itself or a little shorter at the few positions where
they can lie. Only lines that meet another one there are looked at again: their letter
counts, which two edits hardly change, tell apart most of the many lines made from one
template, and a banded bit-parallel edit distance decides on the rest.

Everything is built from Spark's own expressions; only hashes are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from .components import connected_components, join_small
from .jaccard import SIMILARITY_PERCENT
from .shingles import SHINGLE_WORDS

EDITS = 2
# Shorter lines are never removed: list marks, closing brackets and the like.
MIN_CHARS = 20
# A document with a larger share of repeated text may be a copy as a whole. If it nearly
# equals an earlier one, it is left complete, for document-level deduplication to drop.
COPY_PERCENT = 30
# Copies of one document that are compared with it in one place.
COPIES = 100

# Frequent letters and the digits, whose counts tell most lines apart before their texts are compared.
_LETTERS = "et0ao1in2sh3rd4lu5cm6fw7gy8pb9"

# Size of a row that lists line numbers, in rows of 100 bytes.
_WEIGHT = "1 + size(repeated) div 20"


def _segment(length: str, part: int, parts: int) -> tuple[str, str]:
    """SQL for the start (from 1) and length of an even segment of a line of ``length`` characters."""
    late = f"greatest(0, {part} - {parts} + {length} % {parts})"
    return f"(1 + {part} * ({length} div {parts}) + {late})", f"({length} div {parts} + if({part} >= {parts} - {length} % {parts}, 1, 0))"


def _keys(edits: int) -> list[str]:
    """SQL for the hashes of all places where a segment of a line of ``n`` characters or fewer can lie.

    Those of the line's own segments, under which others find it, come first.
    """
    own, other = [], []
    for shorter in range(edits + 1):
        for part in range(edits + 1):
            start, size = _segment(f"(n - {shorter})", part, edits + 1)
            rest = edits - part
            for shift in range(max(-part, shorter - rest), min(part, shorter + rest) + 1):
                (other if shorter or shift else own).append(
                    f"xxhash64({part}, n - {shorter}, substring(line, cast({start} + {shift} as int), cast({size} as int)))")
    return own + other


def _letter_bits(line: str) -> str:
    """SQL for two bits per letter that differ in at most one bit when its count changes by one."""
    parts = []
    for k, letter in enumerate(_LETTERS):
        count = f"((octet_length({line}) - octet_length(replace({line}, '{letter}', ''))) & 3)"
        parts.append(f"shiftleft(cast({count} ^ shiftright({count}, 1) as long), {2 * k})")
    return " | ".join(parts)


def edit_distance(a: str, b: str, edits: int = EDITS) -> Column:
    """The edit distance of two string columns if it is at most ``edits``, else any larger number.

    Bit-parallel and banded: the differences between neighbouring cells of the
    dynamic-programming table are bits of a long, only the ``2 * edits + 1`` diagonals
    around the last cell's are kept, and each character of the shorter string moves
    the band one column on with a few bit operations. Null if either string is null.
    """
    full = (1 << 2 * edits + 1) - 1
    match = " + ".join(f"coalesce(cast(get(p.a, i + {k - edits}) = y as long), 0L) * {1 << k}L" for k in range(2 * edits + 1))
    longer, shorter = (f"split({f}(struct(length({a}) as n, {a} as s), struct(length({b}) as n, {b} as s)).s, '')" for f in ("greatest", "least"))
    return F.expr(f"""
        transform(array(struct({longer} as a, {shorter} as b)), p ->
          if(size(p.a) - size(p.b) > {edits}, {edits + 1}L,
            aggregate(
              transform(p.b, (y, i) -> {match}),
              struct({full & ~((1 << edits) - 1)}L as up, 0L as down, cast(size(p.a) - size(p.b) as long) as cost),
              (s, m) -> transform(
                array(((((m & s.up) + s.up) ^ s.up) | m | s.down) & {full}L),
                same -> struct(
                  ((same & s.up) | ~(shiftright(same, 1) | s.down | ~(same | s.up))) & {full}L as up,
                  shiftright(same, 1) & (s.down | ~(same | s.up)) & {full}L as down,
                  s.cost + 1L - (shiftright(same, {edits} + size(p.a) - size(p.b)) & 1L) as cost))[0]).cost))[0]""")


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """(a, b) hashes of distinct lines within ``edits`` of each other; ``lines`` has (hash, line).

    So few edits change at most two bits each of the letter counts, so of one part more than
    these, one is equal. Lines therefore meet under a segment and a part of their counts,
    which splits the lines that share a common segment.
    """
    distinct = lines.select("hash", "line").distinct().withColumn("n", F.length("line"))
    keys = stage_table(distinct.select("hash", F.array(*map(F.expr, _keys(edits))).alias("keys")), "line-keys")
    keys = keys.select("hash", F.posexplode("keys").alias("at", "key"))
    shared = keys.groupBy("key").agg(F.min("hash").alias("least"), F.max("hash").alias("greatest"), F.min("at").alias("at"))
    shared = stage_table(shared.where(f"least < greatest and at <= {edits}").select("key"), "shared-segments")
    met = stage_table(join_small(keys, shared, "key", "left_semi"), "line-segments")
    texts = join_small(lines.select("hash", "line"), met.select("hash").distinct(), "hash", "left_semi").dropDuplicates(["hash"])
    texts = stage_table(texts.withColumn("letters", F.expr(_letter_bits("line"))), "line-texts")
    width = 2 * len(_LETTERS) // (2 * edits + 1)
    parts = F.expr(f"transform(sequence(0, {2 * edits}), i -> xxhash64(key, i, shiftright(letters, i * {width}) & {(1 << width) - 1}L))")
    met = met.join(texts.select("hash", "letters"), "hash").select("hash", "letters", "at", F.explode(parts).alias("key"))
    pairs = met.where(f"at <= {edits}").alias("x").join(met.alias("y"), F.expr(
        f"x.key = y.key and x.hash != y.hash and bit_count(x.letters ^ y.letters) <= {2 * edits}"))
    pairs = stage_table(pairs.select(F.least("x.hash", "y.hash").alias("a"), F.greatest("x.hash", "y.hash").alias("b")).distinct(), "line-pairs")
    both = pairs.join(texts.select(F.col("hash").alias("a"), F.col("line").alias("left")), "a").join(
        texts.select(F.col("hash").alias("b"), F.col("line").alias("right")), "b")
    return both.where(edit_distance("left", "right", edits) <= edits).select("a", "b")


def _word_runs(text: str) -> Column:
    """Hashes of the distinct word n-grams of a string column, as document-level deduplication forms them."""
    return F.expr(f"""
        transform(array(filter(split(translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\\\\s+'), x -> x != '')), words ->
          array_distinct(transform(sequence(1, greatest(1, size(words) - {SHINGLE_WORDS - 1})), i -> xxhash64(slice(words, i, {SHINGLE_WORDS})))))[0]""")


def _without(text: Column, repeated: str) -> Column:
    """A text without the lines whose numbers the column ``repeated`` lists."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(repeated, at)), "\n")


def _copies(texts: DataFrame, repeated: DataFrame, copy_percent: int) -> DataFrame:
    """(finger) of documents that nearly equal what stays of the document that most of their repeated lines come from.

    ``texts`` has (finger, text), ``repeated`` the numbers, characters and main holder of each document's repeated lines.
    """
    found = join_small(texts, repeated, "finger", weight=_WEIGHT)
    much = F.expr(f"chars * 100 > {copy_percent} * length(text)")
    large = stage_table(found.where(much).select("finger", "holder", "mostly").distinct(), "line-copies")
    # A holder that is largely repeated itself may lose most of its text, so nothing is left whole for its sake.
    pairs = large.where("mostly").select("finger", "holder").join(large.select(F.col("finger").alias("holder")), "holder", "left_anti")
    parts = pairs.groupBy("holder").agg(F.expr(f"1 + count(*) div {COPIES}").alias("parts"))
    pairs = stage_table(pairs.join(parts, "holder").withColumn("part", F.expr("pmod(hash(finger), parts)")), "line-copies")
    holders = pairs.select(F.col("holder").alias("finger"), "parts").distinct()
    kept = join_small(join_small(texts, holders, "finger").dropDuplicates(["finger"]), repeated.select("finger", "repeated"), "finger", "left", _WEIGHT)
    kept = kept.select(F.col("finger").alias("holder"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
                       F.when(F.col("repeated").isNull(), F.col("text")).otherwise(_without(F.col("text"), "repeated")).alias("kept"))
    whole = join_small(texts, pairs.select("finger", "holder", "part"), "finger").dropDuplicates(["finger"])
    both = whole.join(kept, ["holder", "part"]).select("finger", _word_runs("text").alias("own"), _word_runs("kept").alias("held"))
    return both.where(f"size(array_intersect(own, held)) * 100 >= {SIMILARITY_PERCENT} * size(array_union(own, held))").select("finger")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS,
                        min_chars: int = MIN_CHARS, copy_percent: int = COPY_PERCENT) -> DataFrame:
    """``docs`` without lines that repeat an earlier one, plus ``n_lines``, ``n_repeated`` and ``n_dropped``.

    Lines within ``edits`` of each other, directly or through others, are one line. It
    stays where the smallest (id, text hash, line number) has it. Lines of fewer than
    ``min_chars`` characters never count as repeated, nor do the lines of rows that
    repeat an earlier row's id and text. A text stays as it is where repeats make up more
    than ``copy_percent`` of its characters, most of them come from one earlier document,
    and its word n-grams overlap with what stays of that one so far that document-level
    deduplication groups the two. Null texts stay null; columns of ``docs`` called like an
    added one are replaced.
    """
    finger = F.xxhash64(id_col, text_col)
    lines = docs.where(F.length(text_col) >= min_chars).select(
        F.col(id_col).alias("id"), finger.alias("finger"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
    lines = lines.where(F.length("line") >= min_chars).withColumn("hash", F.xxhash64("line"))
    groups = stage_table(connected_components(similar_lines(lines.select("hash", "line"), edits), "a", "b"), "line-groups")
    places = lines.select(F.coalesce("id", F.lit(-(1 << 63))).alias("id"), "finger", "at", "hash", F.length("line").alias("chars")).distinct()
    places = join_small(places, groups.withColumnRenamed("node", "hash"), "hash", "left")
    places = stage_table(places.select("id", "finger", "at", "chars", F.coalesce("component", "hash").alias("line")), "line-places")
    first = places.groupBy("line").agg(F.min(F.struct("id", "finger", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = join_small(places, first, "line").where("struct(id, finger, at) != first").groupBy("finger", F.col("first.finger").alias("holder")).agg(
        F.collect_list("at").alias("repeated"), F.sum("chars").alias("chars"))
    repeated = repeated.groupBy("finger").agg(
        F.flatten(F.collect_list("repeated")).alias("repeated"), F.sum("chars").alias("chars"),
        F.max(F.when(F.col("holder") != F.col("finger"), F.struct("chars", "holder"))).alias("main"))
    repeated = stage_table(repeated.select("finger", "repeated", "chars", "main.holder", F.expr("coalesce(main.chars * 2 > chars, false)").alias("mostly")), "repeated-lines")
    copies = _copies(docs.select(finger.alias("finger"), F.col(text_col).alias("text")), repeated, copy_percent)
    repeated = stage_table(repeated.select("finger", "repeated").join(copies.withColumn("copy", F.lit(True)), "finger", "left"), "repeated-lines")
    rows = docs.select(F.struct("*").alias("row"), finger.alias("finger"))
    rows = join_small(rows, repeated, "finger", "left", _WEIGHT)
    text = F.col("row").getField(text_col)
    drops = F.col("repeated").isNotNull() & F.col("copy").isNull()
    added = {"n_lines": F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))), "n_repeated": F.coalesce(F.size("repeated"), F.lit(0)),
             "n_dropped": F.when(drops, F.size("repeated")).otherwise(0)}
    same = [F.col("row").getField(name).alias(name) for name in docs.columns if name not in (text_col, *added)]
    return rows.select(F.when(drops, _without(text, "repeated")).otherwise(text).alias(text_col), *same, *(x.alias(name) for name, x in added.items())).select(
        *(name for name in docs.columns if name not in added), *added)
