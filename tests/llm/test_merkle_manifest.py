"""Proofs from the distributed logs equal those of a plain recursive tree."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.merkle_manifest import build_manifest, fold, leaf_hash, proof_hash, prove


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes`` and each node's neighbours, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, n in enumerate(at):
            run = n // 3 * 3
            proofs[i] += [nodes[j] for j in range(run, min(run + 3, len(nodes))) if j != n]
            at[i] = n // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_a_plain_tree(spark, levels):
    sizes = {"web": 40, None: 1, "books": 3, "": 10, "é": 28, "code": 9}
    rows = [(None if i == 3 else i * 7 % 101 + 200 * n, source, None if i == 5 else f"text\n{i}", i)
            for n, (source, count) in enumerate(sizes.items()) for i in range(count)]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place long")
    by_source = defaultdict(list)
    text = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    for doc_id, source, body, _ in rows:
        by_source[source].append((doc_id is not None, doc_id or 0, h(text(doc_id), text(body)), doc_id))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sorted(by_source[s], key=lambda r: r[:3])]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    want = sorted((str(r[3]), str(s), r[2], trees[s][0], root, h(*proof, *top), root)
                  for s, top in zip(order, tops) for r, proof in zip(sorted(by_source[s], key=lambda r: r[:3]), trees[s][1]))

    found = prove(build_manifest(docs, leaf_hash("doc_id", "text"), levels=levels))
    got = found.select("doc_id", "source", "leaf", "subroot", "root", proof_hash(), fold("leaf")).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in got) == want


def test_changed_copies_lead_elsewhere(spark):
    docs = spark.createDataFrame([(i, "web", f"text {i}") for i in range(50)], "doc_id long, source string, text string")
    copy = docs.withColumn("now", leaf_hash("doc_id", F.when(F.col("doc_id") % 10 == 3, "other").otherwise(F.col("text"))))
    found = prove(build_manifest(copy, leaf_hash("doc_id", "text"), keep=["now"]))
    assert sorted(r.doc_id for r in found.filter(fold("now") != F.col("root")).collect()) == [3, 13, 23, 33, 43]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    manifest = build_manifest(docs, leaf_hash("text"))
    assert manifest.root is None and prove(manifest).count() == 0
