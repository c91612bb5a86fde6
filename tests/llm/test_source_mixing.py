"""Targets against a plain version, and the words each source gives against its target."""

import random
from collections import defaultdict

import pytest

from fleetlake.llm.source_mixing import mix_sources


def plain_targets(sizes, weights, share=1.5, most=2.0):
    left, open_, out = share * sum(sizes.values()), set(sizes), {}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not above:
            return out | {s: unit * weights[s] for s in open_}
        for s in above:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= above
    return out


def test_targets_and_taken_words(spark):
    rng = random.Random(6)
    names = ["a", "b", "é", "", None, "z", "only empty texts"]
    weights = dict(zip(names, [5.0, 2.0, 1.0, 5.0, 2.0, 1.0, 5.0]))
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)) if n != names[-1] else "", n, 1)
            for i, n in enumerate(rng.choices(names, [60, 20, 200, 3, 30, 500, 5], k=6000))]
    rows += [(rows[0][0], rows[0][1], rows[0][2], 1), (None, "x y", "b", 1), (-7, None, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = mix_sources(docs, table, range_rows=500).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    want = plain_targets(sizes, weights)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for name in names:
        assert abs(taken[name] - want[name]) <= 120, name
    again = mix_sources(docs.repartition(7), table, range_rows=500).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mix_sources(docs, weights).count() == 0
    one = spark.createDataFrame([(1, None, "a")], docs.schema)
    assert [r.copies for r in mix_sources(one, weights).collect()] == [0]
