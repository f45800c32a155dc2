"""The trie of shared conversation prefixes, built from adaptive radix trees.

Every turn is a 16-byte id: 12 bytes of a digest of its role and text, then the
text's size as a big-endian number. A conversation is the ids of its turns in a row.
These keys are sorted and cut into ranges, and each range is put into an adaptive
radix tree: nodes branch by the next byte, grow from lists over an index to full
tables of 256 children, and take all bytes without a branch as one label. Only
depths that are whole turns are nodes of the result.

Neighbouring ranges share the beginnings of the keys around their border. Each range
also learns the keys next to it, so that all sums count every node once, and the few
nodes that it shares are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table
from .components import join_small

TURN_BYTES = 16
# Bytes of keys that one tree holds.
TREE_BYTES = 8 << 20
# Ids of equal conversations are joined in blocks of 2 ** BLOCK_BITS before they are put in order.
BLOCK_BITS = 16

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
          "ends_sha256 string, node binary, parent binary")
_NONE = (1 << 63) - 1


class Node:
    """A node of an adaptive radix tree: the bytes below its parent, its children by their next byte, and totals."""

    __slots__ = ("label", "index", "slots", "above", "top", "n", "least", "ends", "before", "after", "kids", "leaves", "saved")

    def __init__(self, label: bytes):
        self.label = label
        self.index: bytearray | None = bytearray()
        self.slots: list[Node | None] = []
        self.n = self.kids = self.leaves = self.saved = 0
        self.least = _NONE
        self.ends: str | None = None
        self.before = self.after = False

    def _slot(self, byte: int) -> int:
        if self.index is None:
            return byte
        return self.index[byte] - 1 if len(self.index) == 256 else self.index.find(byte)

    def child(self, byte: int) -> Node | None:
        at = self._slot(byte)
        return self.slots[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Set the child for a byte. Up to 16 children are a list, up to 48 have an index by byte, more a full table."""
        at = self._slot(byte)
        if at >= 0:
            self.slots[at] = node
            return
        if len(self.slots) == 16:
            index = bytearray(256)
            for slot, taken in enumerate(self.index):
                index[taken] = slot + 1
            self.index = index
        elif len(self.slots) == 48:
            self.slots = [self.slots[slot - 1] if slot else None for slot in self.index]
            self.index = None
            self.slots[byte] = node
            return
        self.slots.append(node)
        if len(self.index) == 256:
            self.index[byte] = len(self.slots)
        else:
            self.index.append(byte)


def insert(root: Node, key: bytes) -> Node:
    """The node at which a key ends."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            leaf = Node(key[at:])
            node.put(key[at], leaf)
            return leaf
        label = below.label
        if not key.startswith(label, at):
            size = min(len(label), len(key) - at)
            differ = int.from_bytes(label[:size]) ^ int.from_bytes(key[at:at + size])
            size -= (differ.bit_length() + 7) // 8
            middle = Node(label[:size])
            node.put(label[0], middle)
            below.label = label[size:]
            middle.put(below.label[0], below)
            below = middle
        node, at = below, at + len(below.label)
    return node


def _totals(root: Node) -> list[Node]:
    """All nodes, parents first, with the totals of what lies below them."""
    root.above, root.top = None, 0
    order = [root]
    for node in order:
        for below in node.slots:
            if below is not None:
                below.above, below.top = node, node.top + len(node.label)
                order.append(below)
    for node in reversed(order):
        if not node.slots and node.n:
            node.leaves = 1
        above, turns = node.above, _turns(node)
        if node.n:
            node.saved += sum((node.n - (not node.before)) * size for _, size in turns)
        if above is not None:
            above.n += node.n
            above.least = min(above.least, node.least)
            above.leaves += node.leaves
            above.saved += node.saved
            above.kids += int(node.n > 0 and not node.before) if turns else node.kids
            above.before |= node.before
            above.after |= node.after
    return order


def _turns(node: Node) -> list[tuple[int, int]]:
    """(end, text size) of the turns that end inside a node's label."""
    first = TURN_BYTES - node.top % TURN_BYTES
    return [(end, int.from_bytes(node.label[max(0, end - 4):end])) for end in range(first, len(node.label) + 1, TURN_BYTES)]


def trie_rows(keys: list[tuple[bytes, int, int, str]], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """The trie nodes of some distinct keys (key, conversations, least id, digest of ids), as ``_NODES``.

    ``before`` and ``after`` are the neighbouring keys in sorted order. Nodes on their way
    have an id, as other ranges have a part of them; so have the parents of nodes there.
    """
    root = Node(b"")
    for key, side in ((before, "before"), (after, "after")):
        if key is not None:
            setattr(insert(root, key), side, True)
    ended = {}
    for key, n, least, ends in keys:
        node = insert(root, key)
        node.n, node.least, node.ends = n, least, ends
    order = _totals(root)
    # What the last trie node on the way to a tree node is called: its least conversation, or its id if it is shared.
    shared = root.before or root.after
    names = {id(root): (root.least, b"" if shared else None)}
    if root.n:
        yield (root.least, 0, None, root.n, root.kids, root.leaves, root.saved, root.ends, b"" if shared else None, None)
    for node in order[1:]:
        if not node.n:
            continue
        parent, parent_id = names[id(node.above)]
        shared = node.before or node.after
        saved, turns = node.saved, _turns(node)
        for end, size in turns:
            last = end == turns[-1][0]
            turn = None
            if shared:
                whole, stop = before if node.before else after, node.top + end
                turn = hashlib.md5(parent_id + whole[stop - TURN_BYTES:stop]).digest()
            yield (node.least, (node.top + end) // TURN_BYTES, None if parent_id is not None else parent, node.n,
                   node.kids if last else int(not node.before), node.leaves, saved, node.ends if last else None, turn, parent_id)
            saved -= (node.n - (not node.before)) * size
            parent, parent_id = node.least, turn
        names[id(node)] = (parent, parent_id)


def turn_id(role: str, text: str) -> Column:
    """The id of a turn as 32 hexadecimal digits; a null role or text is empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.substring(digest, 1, 2 * TURN_BYTES - 8), F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0"))


def _equal_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, n, least, ids) sorted by key and block become one row per key, with the digest of all its ids."""
    key, n, least, digest = None, 0, 0, None
    for batch in batches:
        done = []
        for next_key, more, first, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if next_key == key:
                n += more
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((key, n, least, digest.hexdigest()))
                key, n, least, digest = next_key, more, first, hashlib.sha256(ids.encode())
        yield _table(done, _KEYS)
    if digest:
        yield _table([(key, n, least, digest.hexdigest())], _KEYS)


_KEYS = pa.schema([("key", pa.binary()), ("n", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])
_ROWS = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                   for name, kind in (field.split() for field in _NODES.split(", "))])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _grow(table: pa.Table) -> pa.Table:
    """The trie nodes of one range of keys; rows of no conversations are the keys next to it."""
    rows = list(zip(*(table.column(name).to_pylist() for name in ("key", "n", "least", "ends"))))
    sides = {side: key for key, n, _, side in rows if not n}
    nodes = trie_rows([row for row in rows if row[1]], sides.get("before"), sides.get("after"))
    return pa.Table.from_batches([_table(list(nodes), _ROWS)])


def conversation_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, key) of every conversation: the ids of its turns in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), turn_id("role", "text").alias("id"))
    rows = turns.select("conv_id", turn.alias("turn")).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    key = F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["id"], ""))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(key.alias("key"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations (their first ``depth`` turns), from the empty one.

    ``turns`` has conv_id, turn, role and text. They are ordered by number, those without
    one first; equal numbers by role, then by a digest of the text. Repeated rows are turns
    of their own; a null role or text is empty. ``conversations`` (conv_id) adds those that may
    have no turns. Rows without a conversation id belong to none and count for nothing, other
    columns are not read, and without conversations there are no rows.

    A node's members are the conversations that begin so: ``n_convs``, the least of them
    ``conv_id``. ``parent_conv_id`` is the parent's, null for the root. ``n_children`` are one
    turn longer, ``n_leaves`` the nodes below (or itself) that none continues. ``saved_bytes`` is
    the text that need not be read again if each node is read once: the bytes of its last
    text for each member but one, summed over all nodes below and itself. ``ends_sha256`` is
    the digest of the comma-joined ids, in order, of members that end here.
    """
    keys = conversation_keys(turns, turns.select("conv_id") if conversations is None else conversations)
    blocks = keys.groupBy("key", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    blocks = stage_table(blocks, "conversation-keys")
    size = blocks.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    ranges = blocks.repartitionByRange(1 + size // TREE_BYTES, "key").sortWithinPartitions("key", "block").select("key", "n", "least", "ids")
    ranges = ranges.mapInArrow(_equal_conversations, "key binary, n long, least long, ends string")
    ranges = stage_table(ranges.withColumn("range", F.spark_partition_id()), "conversation-ranges")
    # One row per range, so that one task can put them in order.
    edges = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("range")
    edges = edges.select("range", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    edges = edges.select("range", F.explode(F.expr("array(struct(before as key, 'before' as ends), struct(after as key, 'after' as ends))")).alias("edge"))
    edges = edges.where("edge.key is not null").select("edge.key", F.lit(0).alias("n"), F.lit(0).alias("least"), "edge.ends", "range")
    nodes = stage_table(ranges.unionByName(edges).groupBy("range").applyInArrow(_grow, _NODES), "trie-nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    shared = stage_table(nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"),
        F.first("parent").alias("parent")), "shared-nodes")
    below = nodes.where("node is null and parent is not null").drop("parent_conv_id").unionByName(shared)
    below = join_small(below, shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    found = nodes.where("node is null and parent is null").unionByName(below)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
