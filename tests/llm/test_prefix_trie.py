"""The prefix trie against a trie built in memory, on conversations made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from wardlens.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as rows of the result."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        children = [n for n in below if len(n) == len(node) + 1]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return rows


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(9)
    lines = ["", "yes", "one more  word", "\x1f a\x0bb", "é ñ"]
    out = {i: [(rng.choice(["user", ""]), rng.choice(lines)) for _ in range(rng.randrange(7))] for i in range(-20, 160)}
    out |= {1000 + i: [("user", "copy")] * 3 for i in range(40)}
    return out | {5000: [("user", f"turn {i}") for i in range(300)]}


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(i, t, r or None, x or None, 1) for i, own in conversations.items() for t, (r, x) in enumerate(own)]
    return spark.createDataFrame([*rows, (None, 0, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int")


def test_trie(spark, turns, conversations, monkeypatch):
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    expected = plain_trie(conversations)
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns.repartition(5), ids).collect()]
    assert len(got) == len(expected) and set(got) == expected
    # A sketch far too small counts too high; the nodes stay the same.
    monkeypatch.setattr(prefix_trie, "cells", lambda digests, width: small_cells(digests, 512))
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()} == expected


small_cells = prefix_trie.cells


def test_no_turns(spark, turns):
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0
    alone = spark.createDataFrame([(3,), (4,)], "conv_id long")
    root = prefix_trie.prefix_trie(turns.where("false"), alone).collect()
    assert [tuple(r)[:-1] for r in root] == [(3, 0, None, 2, 0, 1, 0)]
