"""Leaks planted in made-up documents are found, and alignment scores equal a plain table."""

import random

import numpy as np

from fleetlake.llm.decontamination import (SeedIndex, find_leaks, highest_score, item_words, local_alignment, required_score,
                                            unsearchable_items)


def plain_score(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            h[i + 1][j + 1] = max(0, h[i][j] + (2 if x == y else -1), h[i][j + 1] - 1, h[i + 1][j] - 1)
    return max(map(max, h)) / (2 * len(b))


def test_alignment_equals_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 30))] for _ in range(2))
        score, start, end = local_alignment(np.array(a, np.uint64), np.array(b, np.uint64))
        assert score == plain_score(a, b)
        assert plain_score(a[start:end], b) == score
        assert highest_score(np.array(a), np.unique(b, return_counts=True)) >= score


def test_copies_and_edited_copies_are_found(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 6)))
    text = lambda n: [word() for _ in range(n)]
    items = [text(rng.randint(12, 60)) for _ in range(20)]
    docs, leaks = [], set()
    for d in range(200):
        words = text(rng.randint(0, 300))
        if d % 4 == 0:
            n = rng.randrange(20)
            copy = [w if rng.random() > 0.12 else word() for w in items[n]]
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in copy]
            leaks.add((d, n))
        docs.append((d, " ".join(words), "x"))
    docs += [(900 + i, " ".join(text(50) + items[0] + text(50)), "x") for i in range(100)]  # one item leaked often
    leaks |= {(900 + i, 0) for i in range(100)}
    docs += [(2000, None, None), (2001, "", "x"), (None, " ".join(items[1]), "x")]
    rows = [(i, " ".join(w)) for i, w in enumerate(items)] + [(50, None), (51, "one two"), (None, "a b c d e")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                       spark.createDataFrame(rows, "item_id long, text string"), block_bytes=2_000).collect()
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})
    found = {(r.doc_id, r.item_id) for r in found}
    assert not found - leaks
    assert len(found) >= 0.97 * len(leaks)


def test_edited_copy_in_many_documents_is_found(spark):
    item = [f"w{i}" for i in range(59)]
    copy = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(item))
    docs = spark.createDataFrame([(d, f"d{d} {copy} e{d}") for d in range(40)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(40))


def edited(rng, words, vocabulary):
    """A copy with changed, lost and added words, at regular or random places."""
    out, every, rate = [], rng.choice([0, 2, 3, 4, 5]), rng.random() * 0.4
    for i, word in enumerate(words):
        change = i % every == every - 1 if every else rng.random() < rate
        kind = rng.choice("cla") if change else "k"
        out += {"k": [word], "c": [rng.choice(vocabulary)], "l": [], "a": [word, rng.choice(vocabulary)]}[kind]
    return out


def test_search_equals_alignment_of_everything_with_everything():
    rng = random.Random(6)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3_000)]
    items = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 7, 9, 12, 20, 40, 60]))] for _ in range(60)]
    items.append(["again"] * 12)
    docs = []
    for d in range(400):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        if d % 2:
            at = rng.randint(0, len(words))
            words[at:at] = edited(rng, rng.choice(items), vocabulary)
        docs.append(words)
    docs += [[x for w in items[-2] for x in (w, "between")], []]
    hashes = [item_words(" ".join(w)) for w in docs]
    numbered = [(i, item_words(" ".join(w))) for i, w in enumerate(items)]
    index = SeedIndex(numbered, 0.5)
    ends = np.cumsum([len(h) for h in hashes])
    got = {(int(np.searchsorted(ends, first, side="right")), index.items[n][0])
           for n, first, _ in index.passages(np.concatenate(hashes), ends)}
    want = {(d, i) for d, words in enumerate(hashes) for i, item in numbered
            if len(item) >= 3 and local_alignment(words, item)[0] >= required_score(len(item), 0.5)}
    assert len(want) > 100 and not want - got


def test_regular_edits_are_found_and_fragments_are_not(spark):
    change = lambda n, every: " ".join("other" if i % every == every - 1 else f"w{i}" for i in range(n))
    items = [(1, " ".join(f"w{i}" for i in range(40))), (2, "Who wrote Hamlet?"), (3, "What is the capital?"), (4, "Yes"), (None, "a b c d")]
    docs = [(1, f"so {change(40, 4)} so"), (2, f"so {change(24, 3)} so"), (3, "I know who wrote Macbeth"), (4, "this is what is needed, yes"),
            (5, "long " * 100_000 + "who wrote Hamlet"), (6, None)]
    items_df = spark.createDataFrame([*items, (5, " ".join(f"w{i}" for i in range(24)))], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items_df).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (1, 5), (2, 5), (5, 2)}
    assert [r.item_id for r in unsearchable_items(items_df).collect()] == [4]


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "水的沸点是多少度"), (3, " ".join(f"w{i}" for i in range(15))), (4, "?!")]
    edited = " ".join("other" if i % 4 == 3 else f"w{i}" for i in range(15))
    docs = [(1, "First: who wrote Hamlet? Then more."), (2, "请问：水的沸点是几多度？谢谢"), (3, f"before {edited} after"),
            (4, "Who else came?! 水")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 3)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert find_leaks(docs.filter("false"), docs.toDF("item_id", "text")).count() == 0
