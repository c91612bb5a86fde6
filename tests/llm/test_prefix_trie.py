"""The trie of made-up conversations equals one built from every prefix of every conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from fleetlake.llm.prefix_trie import build_trie

COLUMNS = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m != n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        rows.append((len(node), min(ids), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                     saved, hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("subtree_turns", [3, 40, 2_000])
def test_trie_equals_all_prefixes(spark, subtree_turns):
    rng = random.Random(5)
    # Made-up chat turns: few different ones, so many conversations share their first turns.
    conversations = {i: tuple((rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.randrange(5))) for i in range(60)}
    long = tuple(("user", f"step {i}") for i in range(40))
    conversations |= {100 + i: long[:i * 7] for i in range(6)} | {3_000 + i: long for i in range(5)} | {200: ()}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], "conv_id long, turn long, role string, text string, node string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = build_trie(turns, everyone, subtree_turns, task_turns=100)
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()), key=str) == plain_trie(conversations)


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_repeated_turns_have_a_fixed_order(spark):
    rows = [(i, 1, "user", text) for i, pair in enumerate([("a", "b"), ("b", "a")]) for text in pair]
    found = build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [r.n_convs for r in found.collect()] == [2, 2, 2]
