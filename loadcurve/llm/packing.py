"""Packing tokenised documents into training windows of several lengths, without padding.

Documents are routed by length to tiers of window sizes, each a power of two. Each
tier's windows start with its own longest pieces; what they leave open is filled with
pieces from shorter tiers, the longest that fit first, and the last few places by
cutting one piece. Documents longer than the largest window are cut into whole ones
first. The tokens that a task has left at its end form windows of those powers of two
that add up to their number.

Every task packs the documents of its own partition and keeps a batch of them in
memory, so nothing is shuffled. Windows of one length follow each other in step
groups of equally many tokens.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (256, 512, 1024, 2048)
END_ID = 1
# Tokens in a step group, a multiple of every tier.
STEP_TOKENS = 1 << 16
# Distinct strings between spaces whose ids a task remembers; about 200 bytes each.
REMEMBERED = 300_000

# Latin letters, then any marks but apostrophes, which can begin a token with letters.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")


class TextEncoder:
    """Token ids of whole texts, where spaces and line ends always part tokens.

    The tokenizer sees every distinct string between two of them once; texts are put
    together from these. Only for tokenizers that drop white space, fold case, part
    letters from other characters and then merge bytes, as ``word_bpe_49k.json`` does.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.marks: dict[str, list[int]] = {"": []}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.start, self.length, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _ids(self, word: str) -> list[int]:
        """A word's ids; where there is nothing to normalise but the case, straight from the merges."""
        if not (plain := _PLAIN_WORD.fullmatch(word)):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, marks = plain[1].lower(), plain[2]
        if marks not in self.marks:
            self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        tokens = self.tokenizer.model.tokenize(letters if letters.isascii() else self.as_bytes(letters)[0][0])
        return [token.id for token in tokens] + self.marks[marks]

    def _learn(self, words: list[str]) -> None:
        found = list(map(self._ids, words))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.start = np.concatenate((self.start, len(self.pool) + np.cumsum(lengths) - lengths))
        self.length = np.concatenate((self.length, lengths))
        self.pool = np.concatenate((self.pool, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a string column without nulls, without special tokens."""
        if len(self.known) > self.remembered:
            self._forget()
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [word for word in distinct if word not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        lengths = self.length[at]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.pool[np.repeat(self.start[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum(pc.list_value_length(split).to_numpy())[:-1]])


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file, made on first use."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class Packer:
    """Fills windows from a pool of pieces; a piece is (length, document, start)."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.pool: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, document: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Take a document; yields the largest windows that it fills alone."""
        start, largest = 0, self.tiers[-1]
        while length - start >= largest:
            yield [(largest, document, start)]
            start += largest
        if length > start:
            insort(self.pool, (length - start, document, start))
            self.tokens += length - start

    def _window(self, size: int) -> list[tuple[int, int, int]]:
        """A full window: the longest pieces that fit, then part of the shortest one."""
        window, gap = [], size
        while gap:
            at = bisect_right(self.pool, (gap, 1 << 62, 0)) - 1
            if at >= 0:
                piece = self.pool.pop(at)
            else:
                length, document, start = self.pool.pop(0)
                piece = (gap, document, start)
                insort(self.pool, (length - gap, document, start + gap))
            window.append(piece)
            gap -= piece[0]
        self.tokens -= size
        return window

    def windows(self, last: bool = False) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows, each of the tier of the longest piece left; with ``last`` until nothing is left."""
        while self.tokens >= self.tiers[-1] or last and self.tokens:
            longest = self.pool[-1][0]
            size = next(tier for tier in self.tiers if longest <= tier)
            if self.tokens < size:
                size = 1 << self.tokens.bit_length() - 1
            yield self._window(size)


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         tiers: tuple[int, ...] = TIERS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: its document, its place there and in its window, and its token ids.

    ``start`` and ``offset`` count tokens before the piece in the document and in the
    window, ``ids`` are little-endian unsigned 32-bit numbers, ``window_tokens`` is the
    window's length and ``step_id`` its step group. Each document ends with ``end_id``,
    so null and empty texts are one token long. Rows that repeat an id are documents
    of their own. Other columns are ignored. ``tokenizer`` is a file that executors can
    read, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "window_tokens", "step_id", "ids"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(path).encode, Packer(tiers)
        base = TaskContext.get().partitionId() << 36
        ids: dict[int, tuple[object, np.ndarray]] = {}
        left: dict[int, int] = {}
        filled: dict[int, int] = {}
        count = documents = 0

        def rows(windows: Iterator[list[tuple[int, int, int]]]) -> Iterator[tuple]:
            nonlocal count
            for window in windows:
                size, offset = sum(piece[0] for piece in window), 0
                step = filled.get(size, 0)
                filled[size] = step + size
                for length, document, start in window:
                    name, tokens = ids[document]
                    yield (name, start, length, len(tokens), base + count, offset, size,
                           base + step // STEP_TOKENS * 64 + size.bit_length(), tokens[start:start + length].tobytes())
                    offset += length
                    left[document] -= length
                    if not left[document]:
                        del left[document], ids[document]
                count += 1

        def table(found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 8 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names)

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found: list[tuple] = []
                for name, tokens in zip(part.column(0).to_pylist(), encode(part.column(1).fill_null(""))):
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    ids[documents], left[documents] = (name, tokens), len(tokens)
                    found += rows(packer.add(documents, len(tokens)))
                    documents += 1
                found += rows(packer.windows())
                if found:
                    yield table(found)
        if found := list(rows(packer.windows(last=True))):
            yield table(found)

    schema = ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in names)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(apply, schema)
