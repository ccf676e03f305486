"""The prefix tree of conversations against a plain count of prefixes; all turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from bedside.llm.prefixes import TernaryTree, middle_first, prefix_tree

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _plain_tree(conversations):
    nodes = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = sorted(c for c in members if len(conversations[c]) == len(node))
        yield (min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
               sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
               sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
               sha256(",".join(map(str, ends)).encode()).hexdigest())


@pytest.mark.parametrize("shard_turns", [1, 40, 10_000])
def test_tree_matches_plain_prefixes(spark, shard_turns):
    rng = random.Random(2)
    conversations = {i: [(rng.choice("ua"), rng.choice(["hi", "né", ""])) for _ in range(rng.randint(0, 5))]
                     for i in range(300)}
    conversations |= {i: [("u", "hi"), ("a", "né")] for i in range(300, 500)}
    conversations[500] = [("u", str(i)) for i in range(2000)]
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    expected = sorted(_plain_tree({c: t for c, t in conversations.items() if c < 500}), key=str)
    few = [r for r in rows if r[0] < 500]
    ids = spark.createDataFrame([(c,) for c in range(500)], "conv_id long")
    got = prefix_tree(spark.createDataFrame(few, TURNS).repartition(7), ids, shard_turns).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == expected
    longest = prefix_tree(spark.createDataFrame(rows, TURNS), shard_turns=shard_turns)
    assert longest.agg({"depth": "max"}).first()[0] == 2000


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 0, "user", "first"), (2, 1, "", ""), (2, 1, "", ""),
            (None, 0, "user", "no id")]
    df = spark.createDataFrame([(*r, 1, "k") for r in rows], f"{TURNS}, depth int, key string")
    got = {(r.conv_id, r.depth): (r.n_convs, r.n_leaves) for r in prefix_tree(df).collect()}
    assert got == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (2, 1), (2, 3): (1, 1)}


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_sorted_sequences_give_a_shallow_search():
    tree = TernaryTree()
    for at in middle_first(1000):
        tree.insert([at], at)
    steps, links = {tree.below[0]: 1}, [tree.below[0]]
    for node in links:
        for side in (tree.low[node], tree.high[node]):
            if side:
                steps[side] = steps[node] + 1
                links.append(side)
    assert len(steps) == 1000 and max(steps.values()) == 10
