"""The prefix trie against one that is kept in dictionaries. All turns are made up for the tests."""

import hashlib
import random

import pytest

from loadcurve.llm import prefixes


def expected(conversations):
    members, children = {}, {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(number)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    ends = {node: ",".join(str(x) for x in sorted(numbers) if len(conversations[x]) == len(node)) for node, numbers in members.items()}
    return sorted((min(numbers), len(node), min(members[node[:-1]]) if node else -1, len(numbers), len(children.get(node, [])), leaves[node],
                   saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, numbers in members.items())


@pytest.mark.parametrize("tree_bytes", [prefixes.TREE_BYTES, 400])
def test_trie_is_that_of_all_prefixes(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(prefixes, "TREE_BYTES", tree_bytes)
    r = random.Random(3)
    conversations = {-5: [], 10: []}
    for number in range(20, 160):
        shared = conversations[r.choice(list(conversations))]
        own = [(r.choice(["user", "assistant", ""]), r.choice(["", "é", "hello", f"{r.random()}"])) for _ in range(r.randint(0, 4))]
        conversations[number] = shared[:r.randint(0, len(shared))] + own
    conversations |= {number << 20: conversations[20] for number in range(1, 40)}
    conversations[7] = [("user", str(i)) for i in range(300)]
    conversations[8] = conversations[7][:200]
    rows = [(number, at, role or None, text or None, "x") for number, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, id string")
    numbers = spark.createDataFrame([(number,) for number in conversations], "conv_id long")
    got = prefixes.prefix_trie(turns, numbers).na.fill(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == expected(conversations)


def test_wide_nodes_keep_their_children():
    root, r = prefixes.Node(b""), random.Random(1)
    keys = {bytes(r.choices(range(256), k=r.randint(1, 3))) for _ in range(3000)}
    for key in keys:
        prefixes.insert(root, key).ends = key.hex()
    assert root.index is None
    assert all(prefixes.insert(root, key).ends == key.hex() for key in keys)


def test_order_ties_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, None, "user", "b"), (2, 0, "user", "b"), (2, 5, "user", "a"), (3, 1, "user", "b"), (3, 1, "user", "b")],
                                  "conv_id long, turn long, role string, text string")
    got = {(row.conv_id, row.depth): row.n_convs for row in prefixes.prefix_trie(turns).collect()}
    assert got == {(1, 0): 3, (1, 1): 3, (1, 2): 2, (3, 2): 1}
    assert prefixes.prefix_trie(turns.where("false")).count() == 0
