"""Near-duplicate documents: a similarity join on runs of five words.

1. Each document becomes a set of hashed word runs.  Documents with equal sets are one
   text from here on, however many copies there are.
2. Bands of MinHash values propose candidates: texts meet if all values of any band are
   equal.  All bands have one length, the longest at which a pair exactly at the
   threshold is found with the target recall.
3. Texts that meet are gathered into candidate groups, and inside each group every pair
   is compared exactly.  Groups are split into blocks of bounded size, and each pair of
   blocks is one task's work, which returns counts and groups but no pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetlake.llm.storage import materialise
from fleetlake.llm.words import hash_words, run_hashes, texts_as_bytes
from fleetlake.operators.graph import connected_components


def word_runs(text: bytes, length: int) -> np.ndarray:
    """The distinct hashed runs of ``length`` words; a shorter text is one run, a text without words none."""
    words = hash_words(text.split())
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words


def prefix_length(trees: int, depth: int, threshold: float, recall: float) -> int:
    """Shorten prefixes of ``depth`` values until pairs at the threshold meet in some tree with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def signature(runs: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """MinHash values of a set, one per multiplier."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(runs), 512):
        np.minimum(least, (runs[part:part + 512] * multipliers[:, None]).min(axis=1), out=least)
    return least


def join_similar(docs: DataFrame, threshold: float = 0.8, run_words: int = 5, trees: int = 16, depth: int = 8,
                 recall: float = 0.998, block_texts: int = 2000, block_bytes: int = 8 << 20) -> DataFrame:
    """Group documents whose sets of word runs have a Jaccard similarity of at least ``threshold``.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per row of ``docs``: doc_id;
    class_id, the smallest id among all documents connected to it by links; copy_of, the
    smallest id among documents with the same set; and links, the number of other
    sets that are similar enough.  Null texts and texts without words have no links and
    are their own class.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    length = prefix_length(trees, depth, threshold, recall)
    signed = materialise(docs.mapInArrow(_signer(run_words, trees, length),
                                         "doc_id long, key binary, bytes long, labels array<long>"), "signatures")
    labels = signed.select("key", F.posexplode("labels").alias("tree", "label"))
    shared = (labels.groupBy("tree", "label").agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .filter("first < last").drop("last"))
    meeting = (labels.join(shared, ["tree", "label"]).filter("key <> first")
               .select(F.col("key").alias("src"), F.col("first").alias("dst")).distinct())
    groups = connected_components(meeting, checkpoint=lambda df: materialise(df, "groups"))

    texts = signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes"))
    members = materialise(groups.select(F.col("v").alias("key"), F.col("label").alias("group")).join(texts, "key"), "members")
    sizes = members.groupBy("group").agg(F.greatest(F.floor(F.count("*") / block_texts),
                                                    F.floor(F.sum("bytes") / block_bytes)).alias("blocks"))
    placed = (members.join(sizes, "group")
              .select("key", "doc_id", "group", F.expr("blocks + 1").alias("blocks"),
                      F.expr("pmod(xxhash64(key), blocks + 1)").alias("block")))
    # Their number grows with the documents: sorted and merged at any size, never broadcast.
    held = docs.join(placed.hint("merge"), "doc_id").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    linked = (held.groupBy("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .applyInArrow(_verifier(run_words, threshold), "key binary, first binary, links long"))
    linked = materialise(linked, "links")
    edges = linked.filter("key <> first").select(F.col("key").alias("src"), F.col("first").alias("dst"))
    classes = connected_components(edges, checkpoint=lambda df: materialise(df, "classes"))

    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    by_key = (texts.select("key", F.col("doc_id").alias("copy_of"))
              .join(links, "key", "left").join(classes.withColumnRenamed("v", "key"), "key", "left")
              .withColumn("label", F.coalesce("label", "key")))
    by_key = materialise(by_key, "texts")
    firsts = by_key.groupBy("label").agg(F.min("copy_of").alias("class_id"))
    found = signed.select("doc_id", "key").join(by_key.join(firsts, "label"), "key", "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                        F.coalesce("copy_of", "doc_id").alias("copy_of"), F.coalesce("links", F.lit(0)).alias("links"))


def _signer(run_words: int, trees: int, length: int):
    multipliers = np.random.default_rng(11).integers(0, 2**63, trees * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in batches:
            keys, labels, sizes = [], [], []
            for text in texts_as_bytes(batch["text"]):
                runs = word_runs(text, run_words)
                sizes.append(len(text))
                keys.append(xxh3_128_digest(runs.tobytes()) if len(runs) else None)
                prefixes = signature(runs, multipliers).reshape(trees, length)
                labels.append(run_hashes(prefixes.T, length)[0].view(np.int64) if len(runs) else [])
            yield pa.record_batch({"doc_id": batch["doc_id"], "key": pa.array(keys, pa.binary()),
                                   "bytes": pa.array(sizes, pa.int64()), "labels": pa.array(labels, pa.list_(pa.int64()))})

    return sign


def similar_pairs(sets: list[np.ndarray], threshold: float, chunk: int = 4096) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``threshold``, as a square table.

    Runs that occur in the same sets are counted as one column with a weight, so the
    common part of near copies costs as much as their differences.
    """
    count = len(sets)
    runs, owner = np.concatenate(sets), np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(runs, kind="stable")
    owner = owner[order]
    first = np.flatnonzero(np.diff(runs[order], prepend=runs[order][:1] + np.uint64(1)))
    widths = np.diff(np.append(first, len(runs)))
    marks = np.random.default_rng(13).integers(0, 2**63, count, dtype=np.uint64)
    _, example, weights = np.unique(np.add.reduceat(marks[owner], first), return_index=True, return_counts=True)
    keep = widths[example] > 1
    example, weights = example[keep], weights[keep].astype(np.float32)
    common = np.zeros((count, count), np.float32)
    for at in range(0, len(example), chunk):
        part = example[at:at + chunk]
        table = np.zeros((count, len(part)), np.float32)
        size = widths[part]
        places = np.repeat(first[part] - np.cumsum(size) + size, size) + np.arange(size.sum())
        table[owner[places], np.repeat(np.arange(len(part)), size)] = 1
        common += (table * weights[at:at + chunk]) @ table.T
    sizes = np.array([len(s) for s in sets])
    found = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(found, False)
    return found


def _verifier(run_words: int, threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        same = table["block"][0].as_py() == table["other"][0].as_py()
        sets = {}
        for text, key, block in zip(texts_as_bytes(table["text"]), table["key"].to_pylist(), table["block"].to_pylist()):
            runs = word_runs(text, run_words)
            if xxh3_128_digest(runs.tobytes()) == key:  # else another text under the same id
                sets[key] = (runs, block)
        keys = list(sets)
        if not keys:
            return pa.table({"key": pa.array([], pa.binary()), "first": pa.array([], pa.binary()),
                             "links": pa.array([], pa.int64())})
        found = similar_pairs([sets[k][0] for k in keys], threshold)
        if not same:
            blocks = np.array([sets[k][1] for k in keys])
            found &= blocks[:, None] != blocks
        label, before = np.arange(len(keys)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(found, label, len(keys)).min(axis=1))
        return pa.table({"key": pa.array(keys, pa.binary()), "first": pa.array([keys[i] for i in label], pa.binary()),
                         "links": pa.array(found.sum(axis=1), pa.int64())})

    return verify
