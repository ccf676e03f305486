"""The prefix tree of conversations: which share their first turns, and what reusing those turns would save.

A turn is encoded as 24 bytes, a conversation as the string of its turns. The
conversations are sorted by these strings and dealt to range shards, so a very
common first turn, and even a very common conversation, is spread over many of
them. Every shard numbers its turns and puts them into a ternary search tree,
the middle conversation first, which keeps the tree balanced. Going through the
nodes from the last to the first adds up members, leaves and savings.

Only the prefixes of a shard's first and last conversation can occur in other
shards. They are merged at the end; all other nodes are final.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.llm.corpus import stored

#: Bytes of an encoded turn: the MD5 of its role and text, then the size of its text.
TURN = 24
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
PIECE = f"{NODE}, size long, ends_sha256 string, key binary, above binary, first_end long, ends string"


def encoded_turn(role: str, text: str) -> Column:
    """A turn as ``TURN`` bytes; a NULL role or text is an empty one."""
    who, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.char_length(who).cast("string"), F.lit(":"), who, said))
    return F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(said)), 16, "0")))


class TernaryTree:
    """A ternary search tree over sequences of whole numbers; node 0 is the empty sequence.

    The members of a node are the sequences that begin with it, ``least`` is
    their smallest id. A node stands after its parent.
    """

    def __init__(self) -> None:
        self.symbol, self.parent, self.depth, self.members, self.least = [-1], [-1], [0], [0], [None]
        self.low, self.high, self.below = [0], [0], [0]

    def child(self, node: int, symbol: int) -> int:
        """The child of a node for a symbol, added if it is new."""
        links, at = self.below, node
        while links[at]:
            at = links[at]
            if self.symbol[at] == symbol:
                return at
            links = self.low if symbol < self.symbol[at] else self.high
        links[at] = len(self.symbol)
        self.symbol.append(symbol)
        self.parent.append(node)
        self.depth.append(self.depth[node] + 1)
        for column, value in ((self.members, 0), (self.least, None), (self.low, 0), (self.high, 0), (self.below, 0)):
            column.append(value)
        return links[at]

    def insert(self, symbols: list[int], member: int) -> list[int]:
        """Add a member and return its nodes from the root on."""
        nodes = [0]
        for symbol in symbols:
            nodes.append(self.child(nodes[-1], symbol))
        for node in nodes:
            self.members[node] += 1
            self.least[node] = member if self.least[node] is None else min(self.least[node], member)
        return nodes


def middle_first(n: int) -> Iterator[int]:
    """The numbers below ``n``: the middle one, then those in the middle of each half, and so on."""
    ranges = deque([(0, n)])
    while ranges:
        start, end = ranges.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for every prefix of a conversation, the empty one included."""
    running = sha256()
    keys = [running.digest()[:16]]
    for at in range(0, len(path), TURN):
        running.update(path[at:at + TURN])
        keys.append(running.digest()[:16])
    return keys


def shard_tree(paths: list[bytes], ids: list[int]) -> pd.DataFrame:
    """The nodes of some conversations in sorted order.

    Nodes that other shards can have too carry a ``key``. Their sums leave out
    what lies below other such nodes, and ``ends`` holds the ids of the
    conversations that end there. All other nodes are complete.
    """
    turns = np.frombuffer(b"".join(paths), dtype=[("a", ">u8"), ("b", ">u8"), ("size", ">i8")])
    order = np.lexsort([turns["b"], turns["a"]])
    new = np.r_[True, (turns[order][1:] != turns[order][:-1])] if len(turns) else np.zeros(0, dtype=bool)
    code = np.empty(len(turns), dtype=np.int64)
    code[order] = np.cumsum(new) - 1
    sizes = turns["size"][order][new].tolist()
    ends = np.cumsum([len(p) // TURN for p in paths]).tolist()
    code, tree, last = code.tolist(), TernaryTree(), [0] * len(paths)
    shared: dict[int, bytes] = {}
    for at in middle_first(len(paths)):
        nodes = tree.insert(code[ends[at] - len(paths[at]) // TURN:ends[at]], ids[at])
        last[at] = nodes[-1]
        if at in (0, len(paths) - 1):
            shared |= zip(nodes, _prefix_keys(paths[at]))
    n = len(tree.symbol)
    size = [sizes[s] if s >= 0 else 0 for s in tree.symbol]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        if node not in shared:
            up = tree.parent[node]
            leaves[node] = leaves[node] or 1
            saved[node] += (tree.members[node] - 1) * size[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    ending: dict[int, list[int]] = {}
    for node, member in zip(last, ids):
        ending.setdefault(node, []).append(member)
    listed = [",".join(map(str, ending.get(node, ()))) for node in range(n)]
    parents = [None if up < 0 or up in shared else tree.least[up] for up in tree.parent]
    return pd.DataFrame({
        "conv_id": tree.least, "depth": tree.depth, "parent_conv_id": pd.array(parents, dtype="Int64"),
        "n_convs": tree.members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "size": size,
        "ends_sha256": [None if i in shared else sha256(e.encode()).hexdigest() for i, e in enumerate(listed)],
        "key": [shared.get(node) for node in range(n)], "above": [shared.get(up) for up in tree.parent],
        "first_end": pd.array([ending[i][0] if i in ending else None for i in range(n)], dtype="Int64"),
        "ends": [e if e and i in shared else None for i, e in enumerate(listed)]})


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the nodes that several shards had, from the deepest up; they come summed by key."""
    nodes = sorted((n for batch in batches for n in batch.to_dict("records")), key=lambda n: -n["depth"])
    by_key = {node["key"]: node for node in nodes}
    for node in nodes:
        up = by_key.get(node["above"])
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        node["parent_conv_id"] = up and up["conv_id"]
        if up:
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
    if nodes:
        out = pd.DataFrame(nodes).drop(columns=["size", "above"])
        yield out.astype({"parent_conv_id": "Int64"})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of all ids of a key, which come in order and in pieces."""
    key, running = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch["key"], batch["ends"]):
            if now == key:
                running.update(f",{ids}".encode())
                continue
            if key is not None:
                done.append((key, running.hexdigest()))
            key, running = now, sha256(ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, running.hexdigest())], columns=["key", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 200_000) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d is a sequence of d turns (role, text) with which at least
    one conversation, its member, begins; the root has no turns.
    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the node
    one turn shorter (NULL for the root). ``n_convs`` counts members,
    ``n_children`` the nodes one turn longer, ``n_leaves`` the childless nodes
    in the subtree, and ``saved_tokens`` sums over the subtree the bytes of a
    node's last text for every member but one. ``ends_sha256`` is the SHA-256 of
    the ascending ids, joined by commas, of the members without further turns.

    Turns are taken in the order of ``turn``, NULL first, ties by their encoding.
    A NULL role or text is an empty one, rows without ``conv_id`` are left out,
    and repeated rows are repeated turns. ``conversations`` (conv_id) adds
    conversations that may have no turns. Without conversations there are no
    rows. A tree is built from about ``shard_turns`` turns at a time.
    """
    known = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", encoded_turn("role", "text").alias("key")).alias("said"))
    if conversations is not None:
        also = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
        known = known.unionByName(also, allowMissingColumns=True)
    said = F.transform(F.sort_array(F.collect_list("said")), lambda s: F.hex(s["key"]))
    paths = stored(known.groupBy("conv_id").agg(F.unhex(F.array_join(said, "")).alias("path")), "paths")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paths, ids, size = [], [], 0
        for batch in batches:
            paths += batch["path"].tolist()
            ids += batch["conv_id"].tolist()
            size += batch["path"].str.len().sum() + TURN * len(batch)
            if size >= TURN * shard_turns:
                yield shard_tree(paths, ids)
                paths, ids, size = [], [], 0
        if paths:
            yield shard_tree(paths, ids)

    dealt = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = stored(dealt.mapInPandas(build, PIECE), "pieces")
    shared = pieces.where("key is not null")
    summed = shared.groupBy("key").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "size", "above")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    merged = stored(summed.repartition(1).mapInPandas(_merged, f"key binary, {NODE}"), "merged")
    ends = shared.where("ends is not null").select("key", "first_end", "ends").repartition("key").sortWithinPartitions(
        "key", "first_end").mapInPandas(_digests, "key binary, ends_sha256 string")
    columns = [c.split()[0] for c in NODE.split(", ")] + ["ends_sha256"]
    top = merged.join(ends, on="key", how="left").fillna({"ends_sha256": sha256().hexdigest()}).select(*columns)
    parents = merged.select(F.col("key").alias("above"), F.col("conv_id").alias("parent"))
    rest = pieces.where("key is null").join(parents, on="above", how="left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return top.union(rest.select(*columns))
