"""Probabilities over all segmentations equal a plain enumeration, and documents equal a plain count."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm.lm_scoring import END, Lattice, read_pieces, score_documents


def segmentations(word, pieces):
    """Every way to cut ``word`` into pieces."""
    if not word:
        yield ()
    for n in range(1, len(word) + 1):
        if word[:n] in pieces:
            for rest in segmentations(word[n:], pieces):
                yield (word[:n], *rest)


def test_lattice_equals_all_segmentations():
    rng = random.Random(3)
    letters = [bytes([b]) for b in range(256)]
    pieces = [END, *letters, b" a", b"ab", b"abc", b" ab", b"ca", b"bca", b"\xc3\xa9a"]
    weights = np.array([rng.random() for _ in pieces])
    lattice = Lattice(pieces, np.log(weights / weights.sum()))
    p = dict(zip(pieces, weights / weights.sum()))
    words = [END, b"a", b"abcabca", "éab".encode(), b"\x00\xff", b"bcabcabcabca"]
    counts = np.array([2, 3, 1, 4, 1, 2])
    scores, expected = lattice.score(words), Counter({END: 2})
    for word, count, score in list(zip(words, counts, scores))[1:]:
        ways = {s: math.prod(p[x] for x in s) for s in segmentations(b" " + word, p)}
        assert score == pytest.approx(math.log(sum(ways.values())))
        for way, chance in ways.items():
            for piece in way:
                expected[piece] += count * chance / sum(ways.values())
    assert scores[0] == pytest.approx(math.log(p[END]))
    assert lattice.expect(words, counts) == pytest.approx([expected[x] for x in pieces])


def test_documents_equal_a_plain_count(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "Cat", "sat", "É", "ÉCLAIR", "x" * 50, "on\tmats"]) for _ in range(rng.randrange(30)))
             for _ in range(60)]
    texts += [None, "", " \n", texts[0], "水的沸点 是多少", "never seen before", "long " * 20_000 + "y" * 5_000]
    rows = [(None if i == 5 else i, t, i % 4 == 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, test boolean, word string").repartition(3)
    got = {r.doc_id: r for r in score_documents(docs, vocabulary, F.col("test"), chunk_bytes=2_000, bucket_bytes=10_000).collect()}
    assert len(got) == len(rows)

    tokens = lambda t: [*(t or "").encode().lower().split(), END]
    train = Counter(w for _, t, test, _ in rows if not test for w in tokens(t))
    n, v = train.total(), len(train)
    for doc_id, text, test, _ in rows:
        found, row = tokens(text), got[doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (test, len(found), n)
        assert row.n_known == sum(w in train for w in found)
        assert row.base_score == pytest.approx(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in found))

    lattice = Lattice(read_pieces(vocabulary))
    used = lambda model: 1 + model.expect(list(train), np.array(list(train.values())))
    for _ in range(2):
        learned = used(lattice)
        lattice = Lattice(read_pieces(vocabulary), np.log(learned / learned.sum()))
    for doc_id, text, _, _ in rows:
        assert got[doc_id].score == pytest.approx(lattice.score(tokens(text)).sum() / math.log(10))


def test_held_out_texts_of_the_corpus_are_likelier_than_shuffled_letters(spark, data_dir):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").filter("length(text) > 200")
    reversed_texts = docs.select(F.col("doc_id") + 10**6, F.reverse("text"))
    held_out = (F.col("doc_id") % 5 == 1) | (F.col("doc_id") >= 10**6)
    got = {r.doc_id: r.score for r in score_documents(docs.union(reversed_texts), vocabulary, held_out).collect()}
    pairs = [(score, got[i + 10**6]) for i, score in got.items() if i < 10**6 and i % 5 == 1]
    assert len(pairs) > 10 and all(real > mixed for real, mixed in pairs)


def test_empty_table(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs, vocabulary, F.lit(False)).count() == 0
