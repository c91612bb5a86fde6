"""Repeated passages against a brute-force version over made-up rows."""

import random

from fleetlake.llm.substring_dedup import remove_repeated_passages


def brute(rows, window):
    owner = {}
    docs = [(d, (t or "").encode().split()) for d, t in rows]
    for d, words in docs:
        for i in range(len(words) - window + 1):
            if d is not None:
                key = tuple(words[i:i + window])
                owner[key] = min(owner.get(key, d), d)
    out = []
    for d, words in docs:
        gone = set()
        for i in range(len(words) - window + 1):
            if d is not None and owner[tuple(words[i:i + window])] < d:
                gone.update(range(i, i + window))
        out.append((d, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3)
    shared = [word() for _ in range(40)]
    rows = [(i, " ".join([word() for _ in range(rng.randint(0, 30))] + shared[rng.randint(0, 20):rng.randint(15, 40)]
                         + [word() for _ in range(rng.randint(0, 30))])) for i in range(60)]
    rows += [(70, rows[3][1]), (70, rows[3][1]), (71, None), (72, ""), (73, " \t\n"), (None, rows[4][1]),
             (-5, rows[5][1].replace(" ", "\n")), (74, "x " * 400), (75, "x " * 500), (76, "é ü " * 20)]
    return rows


def check(spark, rows, window, block_bytes):
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, block int, keys int")
    got = remove_repeated_passages(docs, window, block_bytes).collect()
    found = sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in got), key=str)
    assert found == brute(rows, window)


def test_equals_brute_force(spark):
    check(spark, made_up_rows(), 13, 1 << 10)


def test_short_windows_and_a_single_block(spark):
    check(spark, made_up_rows(), 3, 1 << 20)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
