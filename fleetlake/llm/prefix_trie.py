"""The prefix trie of conversations: who shares which first turns, and what sharing them saves.

A node is a distinct sequence of first turns.  The trie is built from its deepest level
upwards.  At each level, conversations that end there join the nodes that survive from
the level below; all of them lose their last turn and are grouped again.  A node is
complete when it is found, so nothing is visited twice.

Turns are digests, never texts.  Equal conversations are merged first.  Subtrees of
bounded size are peeled inside tasks, many at a time, however deep they are.  The tops of
larger subtrees, such as a first turn that a third of all conversations share, are peeled
level by level with Spark aggregates, so no task ever holds such a group.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialise

SEQUENCE_SCHEMA = "conv_id long, node binary, path array<binary>, sizes array<long>"
NODE_SCHEMA = ("node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, above array<binary>, sizes array<long>")
ROOT = b""


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree_turns: int = 2_000,
               task_turns: int = 50_000) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text), the root at depth 0 included.

    Returns node (a digest of the turns), depth, conv_id (the smallest member), the
    parent's conv_id, n_convs (members: conversations that start so), n_children, n_leaves,
    saved_tokens (UTF-8 bytes of text that a cache of shared prefixes saves in the node's
    subtree) and ends_sha256 (digest of the ids of the conversations that end here, sorted
    and joined by commas).  Turns are ordered by number, null first, ties by content; a null
    role or text is empty.  ``conversations`` may name conversations without turns; rows
    without conv_id belong to none.  Without conversations there are no nodes.
    Subtrees of up to ``subtree_turns`` turns are peeled inside tasks.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    content = F.concat(F.octet_length(text("role")), F.lit(":"), text("role"), text("text"))
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, 16)
    turn = F.struct(F.isnotnull("turn").alias("numbered"), "turn", digest.alias("digest"),
                    F.octet_length(text("text")).cast("long").alias("size")).alias("turn")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn)
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = rows.dropna(subset=["conv_id"]).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = materialise(ordered.select("conv_id", "turns.digest", "turns.size").mapInArrow(_chain, SEQUENCE_SCHEMA),
                        "conversation-paths")
    distinct = materialise(paths.groupBy("node").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"),
        F.first("sizes").alias("sizes")), "conversation-ends")

    light, rest = _split(distinct, subtree_turns)
    tasks = (distinct.agg(F.sum(F.size("path"))).first()[0] or 0) // task_turns + 1
    peeled = materialise(light.withColumn("task", F.pmod(F.xxhash64(F.get("path", F.col("cut") - 1)), F.lit(tasks)))
                         .groupBy("task").applyInArrow(_peel, NODE_SCHEMA), "subtrees")
    nodes = [peeled.filter("above IS NULL"), *_peel_tops(peeled.filter("above IS NOT NULL"), rest)]
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = reduce(DataFrame.unionByName, [n.select(columns) for n in nodes])
    nobody = F.lit(hashlib.sha256().hexdigest())
    return found.join(_ended(paths), "node", "left").select(*columns, F.coalesce("ends_sha256", nobody).alias("ends_sha256"))


def _chain(batches):
    """Replace each turn's digest by that of all turns up to it."""
    for batch in batches:
        paths = []
        for digests in batch["digest"].to_pylist():
            path, last = [], ROOT
            for digest in digests:
                last = hashlib.blake2b(last + digest, digest_size=16).digest()
                path.append(last)
            paths.append(path)
        yield pa.record_batch({"conv_id": batch["conv_id"], "node": pa.array([p[-1] if p else ROOT for p in paths], pa.binary()),
                               "path": pa.array(paths, pa.list_(pa.binary())), "sizes": batch["size"]})


def _split(sequences: DataFrame, subtree_turns: int) -> tuple[DataFrame, DataFrame]:
    """Give each sequence the depth ``cut`` at which its subtree is small enough for a task.

    Depths 1, 2, 4 and so on are tried, each only for what is still in a large subtree.
    Sequences that end inside large subtrees are returned apart.
    """
    light, ended, left, cut = [], [], sequences, 1
    while True:
        ended.append(left.filter(F.size("path") < cut))
        longer = left.filter(F.size("path") >= cut).withColumn("top", F.get("path", F.lit(cut - 1)))
        turns = longer.groupBy("top").agg(F.sum(F.size("path") - cut + 1).alias("turns"))
        large = materialise(turns.filter(F.col("turns") > subtree_turns).select("top"), "large-subtrees")
        done = large.isEmpty()
        small = longer if done else longer.join(large, "top", "left_anti")
        light.append(small.select(*sequences.columns, F.lit(cut).alias("cut")))
        if done:
            return reduce(DataFrame.union, light), reduce(DataFrame.union, ended)
        left = materialise(longer.join(large, "top", "left_semi").select(*sequences.columns), "large-subtree-paths")
        cut *= 2


class _Node:
    """A node under construction, and the path that led to it."""

    def __init__(self, path: list[bytes], sizes: list[int], cut: int, depth: int):
        self.path, self.sizes, self.cut, self.depth, self.parent = path, sizes, cut, depth, None
        self.conv_id, self.n_convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def row(self) -> tuple:
        top = self.parent is None
        return (self.path[self.depth - 1], self.depth, self.conv_id, None if top else self.parent.conv_id, self.n_convs,
                self.children, self.leaves, self.saved, self.path[:self.depth - 1] if top else None,
                self.sizes[:self.depth - 1] if top else None)


def _peel(table: pa.Table) -> pa.Table:
    """All nodes of whole subtrees, deepest first; the top of each keeps the path above it."""
    ended = defaultdict(list)
    for row in table.select(["path", "sizes", "cut", "conv_id", "n_convs"]).to_pylist():
        ended[len(row["path"])].append(row)
    found, surviving = [], {}
    for depth in range(max(ended), 0, -1):
        for row in ended.pop(depth, ()):
            key = row["path"][depth - 1]
            if key not in surviving:
                surviving[key] = _Node(row["path"], row["sizes"], row["cut"], depth)
            surviving[key].add(row["conv_id"], row["n_convs"])
        above = {}
        for node in surviving.values():
            node.leaves = node.leaves or 1
            node.saved += (node.n_convs - 1) * node.sizes[depth - 1]
            found.append(node)
            if depth > node.cut:
                key = node.path[depth - 2]
                if key not in above:
                    above[key] = _Node(node.path, node.sizes, node.cut, depth - 1)
                node.parent = parent = above[key]
                parent.add(node.conv_id, node.n_convs)
                parent.children += 1
                parent.leaves += node.leaves
                parent.saved += node.saved
        surviving = above
    return pa.table(list(zip(*(n.row() for n in found))), _NODES)


def _peel_tops(tops: DataFrame, ended: DataFrame) -> list[DataFrame]:
    """The remaining levels, each one aggregate over the level below and the conversations that end there."""
    depths = tops.select((F.col("depth") - 1).alias("depth")).union(ended.select(F.size("path")))
    deepest = depths.agg(F.max("depth")).first()[0]
    if deepest is None:
        return []
    levels, below = [], None
    for depth in range(deepest, -1, -1):
        children = tops.filter(F.col("depth") == depth + 1)
        children = children if below is None else children.unionByName(below)
        key = F.coalesce(F.get("path", F.lit(depth - 1)), F.lit(ROOT)) if depth else F.lit(ROOT)
        merged = children.select(F.col("above").alias("path"), "sizes", "conv_id", "n_convs", F.lit(1).alias("child"),
                                 "n_leaves", "saved_tokens")
        newly = ended.filter(F.size("path") == depth).select("path", "sizes", "conv_id", "n_convs", F.lit(0), F.lit(0), F.lit(0))
        n_convs = F.sum("n_convs")
        size = F.coalesce(F.get(F.first("sizes"), F.lit(depth - 1)), F.lit(0)) if depth else F.lit(0)
        level = merged.union(newly).groupBy(key.alias("node")).agg(
            F.lit(depth).cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
            n_convs.alias("n_convs"), F.sum("child").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
            (F.sum("saved_tokens") + (n_convs - 1) * size).alias("saved_tokens"),
            F.slice(F.first("path"), 1, max(depth - 1, 0)).alias("above"), F.slice(F.first("sizes"), 1, max(depth - 1, 0)).alias("sizes"))
        level = materialise(level, "top-level")
        parents = level.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        parent = F.coalesce(F.get("above", F.lit(depth - 1)), F.lit(ROOT)) if depth else F.lit(ROOT)
        levels.append(children.drop("parent_conv_id").withColumn("parent", parent).join(parents, "parent"))
        below = level
    return [*levels, below]


def _ended(paths: DataFrame) -> DataFrame:
    """Per node, the digest of the sorted ids that end there; ids are joined in short runs, then hashed as a stream."""
    runs = paths.groupBy("node", F.expr("conv_id div 1024").alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def hash_runs(batches):
        last, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    nodes.append(last)
                    digests.append(state.hexdigest())
                last, state = node, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return runs.repartition("node").sortWithinPartitions("node", "run").mapInArrow(hash_runs, "node binary, ends_sha256 string")


_NODES = pa.schema([("node", pa.binary()), *((c, pa.int64()) for c in (
    "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ("above", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64()))])
