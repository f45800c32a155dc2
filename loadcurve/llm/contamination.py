"""Which documents hold passages of benchmark items, by a prefix-filtered containment join.

An item is covered by windows of consecutive words. A document can hold a window
only if it holds all of the window's shingles, so it is enough to look for one:
the rarest. These few rarest shingles are the join keys; each one carries the item's
words around it. Where a document has the key, the words on both sides are compared
until they differ, which verifies every window around that place at once. The
comparison stops at the ends of the document and of the item, and a match counts
only if it is at least a window long.

Everything is built from Spark's own expressions; documents are read and split once
for each block of keys, and only hits and word counts are shuffled. Texts are looked
through in short overlapping pieces, so that the cost grows with their length only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage_table

WINDOW_WORDS = 13
KEY_WORDS = 3
# A document is contaminated from this share of its words on, in percent.
CONTAMINATED_PERCENT = 5
# Keys that are broadcast at once, about 500 bytes each; more keys take more passes.
KEYS_PER_BLOCK = 200_000

# Words at whose places keys are looked up in one piece of a document.
PIECE_WORDS = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column | str) -> Column:
    """Lower-case words of a text: runs of a-z, digits and all characters beyond ASCII. Null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.filter(F.split(lower, _SEPARATORS), lambda word: word != "")


def _shingles(size: int) -> str:
    """SQL for the hash of the ``size`` words from each place of the array ``w`` on."""
    parts = ", ".join(["word", *(f"get(w, i + {k})" for k in range(1, size))])
    return f"transform(slice(w, 1, greatest(0, size(w) - {size - 1})), (word, i) -> xxhash64({parts}))"


def window_keys(items: DataFrame, item_id: str = "item_id", text_col: str = "text",
                window: int = WINDOW_WORDS, size: int = KEY_WORDS) -> DataFrame:
    """(key, key_words, item_id, need, around, place): the rarest shingle of every window, once per place.

    ``around`` holds the item's words within reach of the key and ``place`` where
    the key starts in it. ``need`` is the window's length: that of the item if it is
    shorter. Rarity is the number of items with the shingle; of equally rare ones,
    the longest is the key, then the one with the smallest hash.
    """
    split = items.select(F.col(item_id).alias("item_id"), words(text_col).alias("w")).where("size(w) > 0").distinct()
    split = split.withColumn("need", F.least(F.size("w"), F.lit(window))).withColumn("k", F.least("need", F.lit(size)))
    grams = reduce(lambda other, k: F.when(F.col("k") == k, F.expr(_shingles(k))).otherwise(other), range(1, size), F.expr(_shingles(size)))
    split = split.withColumn("grams", grams)
    places = split.select("item_id", "w", "need", "k", F.posexplode("grams").alias("at", "gram"))
    common = places.groupBy("gram").agg(F.count_distinct("item_id", "w").alias("items"))
    places = places.join(common, "gram").withColumn(
        "rank", F.struct("items", (-F.length(F.array_join(F.expr("slice(w, at + 1, k)"), ""))).alias("long"), "gram", "at"))
    # Each place offers itself to the windows that hold it; each window takes the rarest.
    starts = places.withColumn("start", F.explode(F.expr(
        "sequence(greatest(0, at - need + k), least(at, size(w) - need))")))
    chosen = starts.groupBy("item_id", "w", "need", "k", "start").agg(F.min("rank").alias("rank")).select(
        "item_id", "w", "need", "k", "rank.gram", "rank.at").distinct()
    low = F.expr("greatest(0, at - need + k)")
    return chosen.select(F.col("gram").alias("key"), F.col("k").alias("key_words"), "item_id", "need",
                         F.slice("w", low + 1, F.col("at") - low + F.col("need")).alias("around"), (F.col("at") - low).alias("place"))


def _pieces(window: int, size: int) -> Column:
    """Pieces (start, lead, w) of the array ``w``: keys from word ``start`` on, behind the ``lead`` words that a window may reach back."""
    return F.expr(f"""
        transform(sequence(0, greatest(0, size(w) - 1) div {PIECE_WORDS}), piece -> struct(
          piece * {PIECE_WORDS} as start, least(piece * {PIECE_WORDS}, {window}) as lead,
          slice(w, piece * {PIECE_WORDS} - least(piece * {PIECE_WORDS}, {window}) + 1,
                least(piece * {PIECE_WORDS}, {window}) + {PIECE_WORDS + size + window}) as w))""")


def _piece_keys(size: int) -> Column:
    """Hashes of the ``size`` words from each of a piece's places on, as ``_shingles`` forms them."""
    parts = ", ".join(["word", *(f"get(w, lead + i + {k})" for k in range(1, size))])
    return F.expr(f"transform(slice(w, lead + 1, greatest(0, least({PIECE_WORDS}, size(w) - lead - {size - 1}))), (word, i) -> xxhash64({parts}))")


def _run(direction: int) -> Column:
    """How many words before (-1) or after (1) the key agree, up to the window's reach."""
    here, there = ("at - d", "place - d") if direction < 0 else ("at + key_words - 1 + d", "place + key_words - 1 + d")
    reach = "need - key_words"
    same = f"transform(sequence(1, {reach}), d -> coalesce(get(w, {here}) = get(around, {there}), false))"
    return F.expr(f"if({reach} = 0, 0, coalesce(nullif(array_position({same}, false), 0) - 1, {reach}))")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                  percent: int = CONTAMINATED_PERCENT, keys_per_block: int = KEYS_PER_BLOCK) -> DataFrame:
    """(id, finger, n_words, n_hit, items, contaminated) of every row of ``docs``; ``finger`` is the hash of id and text.

    ``n_hit`` counts the words inside any occurrence of any item's window, ``items``
    lists the ids of those items as text, in order. Null and wordless texts have no
    words and are clean; an item without words hits nothing. Rows with a null id are
    judged as well. Other columns are ignored.
    """
    keys = stage_table(window_keys(items, item_id, item_text, window), "window-keys")
    sizes = keys.groupBy("key_words").count().collect()
    blocks = 1 + sum(row["count"] for row in sizes) // keys_per_block
    split = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("finger"), words(text_col).alias("w"))
    split = split.select("id", "finger", F.size("w").alias("n_words"), F.explode(_pieces(window, KEY_WORDS)).alias("piece"))
    split = split.select("id", "finger", "n_words", "piece.*")
    found = []
    for size in sorted({row["key_words"] for row in sizes} or {1}):
        for block in range(blocks):
            part = keys.where((F.col("key_words") == size) & (F.pmod(F.hash("key"), F.lit(blocks)) == block))
            grams, first = _piece_keys(size), not found
            if first:  # A null key stands for the document itself and brings its word count along.
                grams = F.when(F.col("start") == 0, F.concat(grams, F.array(F.lit(None).cast("long")))).otherwise(grams)
            places = split.select("id", "finger", "n_words", (F.col("start") - F.col("lead")).alias("skipped"), "lead", "w",
                                  F.posexplode(grams).alias("at", "key")).withColumn("at", F.col("at") + F.col("lead"))
            hits = places.join(F.broadcast(part), "key", "left" if first else "inner")
            hits = hits.where("key is null or item_id is not null" if first else "true")
            hits = hits.withColumn("before", _run(-1)).withColumn("after", _run(1))
            found.append(hits.where("key is null or before + key_words + after >= need").select(
                "id", "finger", "n_words", F.expr("if(key is null, 1, 0)").alias("self"),
                F.expr("if(key is null, null, struct(skipped + at - before as low, skipped + at + key_words + after as high))").alias("hit"),
                F.col("item_id").cast("string").alias("item")))
    merged = reduce(DataFrame.unionByName, found).groupBy("id", "finger").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum("self").alias("copies"),
        F.array_sort(F.collect_set("hit")).alias("hits"), F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.expr("aggregate(hits, struct(0L as n, 0L as high), (s, x) -> struct("
                     "s.n + greatest(0, x.high - greatest(x.low, s.high)) as n, greatest(s.high, x.high) as high)).n")
    rows = merged.select("id", "finger", "n_words", covered.alias("n_hit"), "items", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return rows.drop("copy").withColumn("contaminated", F.expr(f"n_hit > 0 and n_hit * 100 >= {percent} * n_words"))
