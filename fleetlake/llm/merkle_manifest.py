"""A Merkle tree over the documents of each source, and one over the sources.

``build_manifest`` hashes documents in order of their ids, three nodes at a time, until
one root remains; ``prove`` gives each document the siblings that lead from its hash to
the root, so a copy can be checked without the other documents.

Tasks build aligned blocks of a fixed number of levels.  A builder appends each node when it is
complete, children before parents, so its log needs no pointers: the place of any node
follows from how many nodes are complete when its last leaf is.  Proofs are read from the
logs by that formula.  The tops of the blocks are the leaves of the next tier, so a source
of any size is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialise

#: Children of a node.
ARITY = 3

STEPS = "array<struct<left:binary,right:binary>>"


@dataclass
class Manifest:
    """The logs of all builders, tier by tier: first the trees of the sources, then the tree over the sources."""

    leaves: DataFrame
    source_tiers: list[DataFrame]
    sources: DataFrame
    root_tiers: list[DataFrame]
    root: str | None
    levels: int


def leaf_hash(*fields: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the fields in order: each its length in UTF-8 bytes, a colon and its text; null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build_manifest(docs: DataFrame, leaf: Column, keep: Sequence[str] = (), levels: int = 8) -> Manifest:
    """The trees over ``docs`` (doc_id, source), each document represented by the hash ``leaf``.

    Within a source, documents are ordered by doc_id, null first, and rows with equal ids by
    their hashes; sources by name, null first.  A node is the hash of its children, which are
    ``ARITY`` neighbours or, at the end of a level, fewer.  Columns named in ``keep`` stay
    with the leaves.  Without documents there is no root.  A task builds up to ``levels``
    levels, so it holds ``ARITY ** levels`` leaves.
    """
    # Trees are named so that null sorts first and equals itself.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    rows = materialise(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), "source",
                                   leaf.alias("leaf"), *keep), "leaves")
    leaves = _numbered(rows, ["doc_id", "leaf"]).withColumn("node", F.unhex("leaf"))
    source_tiers, tops = _grow(leaves, levels)
    sources = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    root_tiers, top = _grow(sources, levels)
    root = top.select(F.lower(F.hex("node"))).first()
    return Manifest(leaves, source_tiers, sources, root_tiers, root and root[0], levels)


def prove(manifest: Manifest) -> DataFrame:
    """Each document's way to the root: its row of ``manifest.leaves``, subroot, root and steps.

    ``steps`` holds, for each level from the document upwards, the joined hashes of the
    neighbours to the left and to the right of its node.
    """
    nothing = F.array().cast(STEPS)
    above = manifest.root_tiers[-1].select("tree", "block", nothing.alias("above"), F.lit(None).cast("binary").alias("subroot"))
    sources = _descend(manifest.sources, manifest.root_tiers, above, manifest.levels)
    above = sources.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("steps").alias("above"),
                           F.col("node").alias("subroot"))
    found = _descend(manifest.leaves, manifest.source_tiers, above, manifest.levels)
    return (found.withColumn("subroot", F.lower(F.hex("subroot"))).withColumn("root", F.lit(manifest.root))
            .drop("tree", "place", "total", "node", "block"))


def fold(leaf: str, steps: str = "steps") -> Column:
    """The root to which a document's hash leads by its steps; the manifest's own root only if nothing has changed."""
    text = lambda digests: F.lower(F.hex(digests))
    return F.aggregate(steps, F.col(leaf), lambda node, s: F.sha2(F.concat(text(s.left), node, text(s.right)), 256))


def proof_hash(steps: str = "steps") -> Column:
    """SHA-256 of all neighbours' hashes in a proof, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.lower(F.hex(F.concat(s.left, s.right)))), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its tree, from 0, and the tree's ``total``; no tree is sorted in one task."""
    ranges = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    ranges = materialise(ranges, "ranges")
    by_range = Window.partitionBy("tree").orderBy("range")
    sizes = ranges.groupBy("tree", "range").agg(F.count("*").alias("size")).select(
        "tree", "range", (F.sum("size").over(by_range) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy("tree")).alias("total"))
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranges.withColumn("place", inside).join(sizes, ["tree", "range"]).withColumn(
        "place", F.col("place") + F.col("before")).drop("range", "before")


def _grow(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Build tier upon tier until every tree has one node; returns the builders' logs and the last nodes."""
    tiers = []
    while True:
        blocks = _in_blocks(nodes.select("tree", "place", "total", "node"), levels)
        tiers.append(materialise(blocks.groupBy("tree", "block").applyInArrow(_builder(levels), LOG_SCHEMA), "merkle-log"))
        nodes = _tops(tiers[-1])
        if nodes.filter("total > 1").isEmpty():
            return tiers, nodes


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {ARITY ** levels}"))


def _tops(logs: DataFrame) -> DataFrame:
    """The tops of a tier's blocks, which are the leaves of the next tier."""
    return logs.select("tree", F.col("block").alias("place"), F.col("blocks").alias("total"), F.col("top").alias("node"))


def node_place(level: int, number: int, leaves: int, levels: int) -> int:
    """Where a log of ``leaves`` leaves and ``levels`` levels above them holds a node.

    All nodes whose last leaf comes earlier are complete before it, then those below it that
    share its last leaf, one per level.
    """
    last = min((number + 1) * ARITY ** level, leaves) - 1
    return level + sum(last // ARITY ** n for n in range(levels + 1))


def height(leaves: int) -> int:
    """Levels above the leaves of a whole tree."""
    levels = 0
    while ARITY ** levels < leaves:
        levels += 1
    return levels


def _builder(most: int):
    """One block's log: each node's hash, appended when the node is complete."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaves, total = table.num_rows, table["total"][0].as_py()
        levels = most if total > ARITY ** most else height(leaves)
        log = []
        for done, leaf in enumerate(table["node"].to_pylist(), 1):
            log.append(leaf)
            for level in range(1, levels + 1):
                if done % ARITY ** level and done < leaves:
                    break
                number = (done - 1) // ARITY ** level
                below = range(number * ARITY, min((number + 1) * ARITY, -(-leaves // ARITY ** (level - 1))))
                children = (log[node_place(level - 1, n, leaves, levels)].hex() for n in below)
                log.append(hashlib.sha256("".join(children).encode()).digest())
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "leaves": [leaves], "levels": [levels],
                         "blocks": [-(-total // ARITY ** most)], "top": pa.array(log[-1:], pa.binary()),
                         "log": pa.array([b"".join(log)], pa.binary())})

    return build


def _descend(nodes: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Add ``steps`` and ``subroot`` to the nodes below the tiers, given those above each tree's top."""
    for tier in range(len(tiers) - 1, -1, -1):
        below = _in_blocks(_tops(tiers[tier - 1]) if tier else nodes, levels)
        logs = tiers[tier].join(above, ["tree", "block"])
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in below.schema) + f", steps {STEPS}, subroot binary"
        found = below.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(_read_steps, schema)
        above = found.select("tree", F.col("place").alias("block"), F.col("steps").alias("above"), "subroot")
    return found


def _read_steps(nodes: pa.Table, logs: pa.Table) -> pa.Table:
    """The neighbours on the way up from each node of a block, read from the block's log."""
    row = logs.to_pylist()[0]
    leaves, levels, log = row["leaves"], row["levels"], row["log"]
    sides = []
    for level in range(levels):
        places = [32 * node_place(level, n, leaves, levels) for n in range(-(-leaves // ARITY ** level))]
        digests = [log[at:at + 32] for at in places]
        runs = [digests[n - n % ARITY:n - n % ARITY + ARITY] for n in range(len(digests))]
        sides.append([(b"".join(run[:n % ARITY]), b"".join(run[n % ARITY + 1:])) for n, run in enumerate(runs)])
    above = [(s["left"], s["right"]) for s in row["above"]]
    places = nodes["place"].to_numpy()
    steps = [[side[place // ARITY ** level] for level, side in enumerate(sides)] + above
             for place in (places - places.min()).tolist()]
    return (nodes.append_column("steps", pa.array(steps, _STEPS))
            .append_column("subroot", pa.array([row["subroot"]] * nodes.num_rows, pa.binary())))


LOG_SCHEMA = "tree string, block long, leaves long, levels long, blocks long, top binary, log binary"
_STEPS = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))
