"""Text measures against plain Python, and recovery of known accuracies from made-up votes."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.quality_rules import estimate_accuracies, judge_quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def texts():
    rng = random.Random(3)
    for n in [0, 1, 2, 3, 4, 5, 49, 50, 51, *[rng.randint(20, 400) for _ in range(60)]]:
        few = rng.choice([3, 20, 2000])
        yield "".join(rng.choice([" ", " ", "\n", "\t", "  "]) + rng.choice("aéß😀#$|") * rng.randint(1, 4) +
                      str(rng.randrange(few)) for _ in range(n))
    yield from [None, "", "\n\n", "same line\nsame line\nsame line", "a b c\u0085d\x1ce", "a b c " * 100]


def test_measures_equal_plain_python(spark):
    rows = [(i, t, i) for i, t in enumerate(texts())]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = measures(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_accuracies_are_recovered(spark):
    rng, rows = random.Random(4), Counter()
    right = [(0.99, 0.6), (0.95, 0.5), (0.9, 0.7), (0.97, 0.4)]
    for _ in range(20000):
        good = rng.random() < 0.8
        cast = tuple(0 if rng.random() < 0.2 else (1 if good else -1) * (1 if rng.random() < (a if good else b) else -1)
                     for a, b in right)
        rows[cast] += 1
    names = ["a", "b", "c", "d"]
    patterns = spark.createDataFrame([(*k, n) for k, n in rows.items()], [*names, "texts"])
    found = estimate_accuracies(patterns, names)
    assert found.prior == pytest.approx(0.8, abs=0.05)
    for good, bad, (a, b) in zip(found.on_good, found.on_bad, right):
        assert good == pytest.approx(a, abs=0.04) and bad == pytest.approx(b, abs=0.12)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).filter(F.col("kept")).count() == 0
