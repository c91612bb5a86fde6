"""Groups and link counts against all pairs of made-up documents."""

import random

from fleetlake.llm.jaccard_join import join_similar, prefix_length


def runs(text):
    words = (text or "").encode().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def brute(rows):
    sets = {}
    for d, t in rows:
        if runs(t):
            sets.setdefault(runs(t), []).append(d)
    keys = list(sets)
    near = {a: [b for b in keys if b is not a and len(a & b) >= 0.8 * len(a | b)] for a in keys}
    out = {}
    for start in keys:
        seen, todo = {start}, [start]
        while todo:
            new = [b for b in near[todo.pop()] if b not in seen]
            seen.update(new)
            todo += new
        for d in sets[start]:
            out[d] = (min(min(sets[k]) for k in seen), min(sets[start]), len(near[start]))
    return out


def made_up_rows():
    rng = random.Random(8)
    text = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    rows = []
    for group in range(25):
        base = text(rng.choice([3, 5, 40, 120, 400]))
        for _ in range(rng.choice([1, 2, 5, 60])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = str(rng.randrange(10**6))
            rows.append((len(rows), " ".join(copy)))
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "a"), (9004, "a"), (9005, "b " * 50000), (9006, "b " * 9)]
    return rows


def check(spark, block_texts):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, block int, key string")
    got = {r.doc_id: (r.class_id, r.copy_of, r.links) for r in join_similar(docs, block_texts=block_texts).collect()}
    want = brute(rows)
    assert len(got) == len(rows)
    assert all(got[d] == (d, d, 0) for d in (9000, 9001, 9002))
    wrong = [d for d, w in want.items() if got[d] != w]
    assert len(wrong) <= 0.01 * len(rows), [(got[d], want[d]) for d in wrong[:5]]


def test_equals_all_pairs(spark):
    check(spark, 2000)


def test_groups_split_over_blocks(spark):
    check(spark, 10)


def test_prefixes_are_shortened_until_the_recall_is_met():
    assert prefix_length(16, 8, 0.8, 0.998) == 5
    assert prefix_length(16, 8, 0.8, 0.5) == 8
    assert prefix_length(1, 8, 0.8, 0.999) == 1


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
