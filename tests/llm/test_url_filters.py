"""Verdicts against a plain walk through the dated list, with made-up addresses."""

import random
from datetime import datetime, timedelta

from fleetlake.llm.url_filters import judge_captures


def plain(url, at, entries):
    if url is None or at is None or "://" not in url:
        return None
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    name, _, path = rest.partition("/")
    name = name.split("@")[-1].split(":")[0].lower().rstrip(".")
    if not name:
        return None
    labels, steps = name.split("."), path.split("/")
    keys = {".".join(labels[i:]) for i in range(len(labels))} | {name + "/" + "/".join(steps[:i + 1]) for i in range(len(steps))}
    active = []
    for key in keys:
        for kind in {category for p, category, _, _ in entries if p == key}:
            past = [(t, listed) for p, category, listed, t in entries if (p, category) == (key, kind) and t <= at]
            if past and max(past)[1]:
                active.append((-len(key), key, kind))
    return min(active)[1:] if active else None


def test_equals_plain_walk(spark):
    rng, start = random.Random(12), datetime(2024, 1, 1)
    moment = lambda: start + timedelta(hours=rng.randrange(200))
    hosts = ["a.com", "x.a.com", "y.x.a.com", "b.org", "c.b.org", "hot.net"]
    paths = ["", "/", "/p", "/p/q", "/p/q/r.html", "/pq", "//p"]
    patterns = hosts + [h + p for h in hosts for p in ("/p", "/p/q")] + ["com"]
    entries = [(rng.choice(patterns), rng.choice(["spam", "adult"]), rng.random() < 0.6, moment()) for _ in range(60)]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'u@'])}{rng.choice(hosts + ['hot.net'] * 5).upper()}"
            f"{rng.choice(['', ':80', '.'])}{rng.choice(paths)}{rng.choice(['', '?a=/p', '#x'])}" for _ in range(600)]
    rows = [(i, u, moment(), "mine") for i, u in enumerate(urls)]
    rows += [(9000, None, moment(), "x"), (9001, "http://a.com/", None, "x"), (9002, "no address", moment(), "x"),
             (9003, "http:///p", moment(), "x"), (9004, "http://a.com/" + "p/" * 20000, moment(), "x"), rows[0]]
    got = judge_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, salt string"),
                         spark.createDataFrame(entries + [(None, "spam", True, start), ("a.com", "spam", True, None)],
                                               "pattern string, category string, listed boolean, changed_at timestamp"))
    assert got.columns == ["page_id", "url", "fetched_at", "salt", "blocked", "pattern", "category"]
    got = got.collect()
    assert len(got) == len(rows) and sum(r.blocked for r in got) > 50
    for r in got:
        want = plain(r.url, r.fetched_at, entries)
        assert (r.blocked, r.pattern, r.category) == ((True, *want) if want else (False, None, None)), r


def test_case_counts_in_paths_but_not_in_hosts(spark):
    at = datetime(2024, 1, 1)
    urls = ["http://a.com/Spam/x", "http://A.COM/Spam", "http://a.com/spam/x", "http://b.org/x"]
    got = judge_captures(spark.createDataFrame([(u, at) for u in urls], "url string, fetched_at timestamp"),
                         spark.createDataFrame([("A.com/Spam/", "spam", True, at), ("B.Org", "spam", True, at)],
                                               "pattern string, category string, listed boolean, changed_at timestamp"))
    assert {r.url: r.pattern for r in got.collect()} == dict(zip(urls, ["a.com/Spam", "a.com/Spam", None, "b.org"]))


def test_categories_are_listed_and_delisted_separately(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [("a.com", "spam", True, day(1)), ("a.com", "adult", True, day(1)), ("a.com", "adult", False, day(3)),
               ("a.com", None, False, day(5))]
    got = judge_captures(spark.createDataFrame([("http://a.com/", day(n)) for n in (2, 4, 6)], "url string, fetched_at timestamp"),
                         spark.createDataFrame(entries, "pattern string, category string, listed boolean, changed_at timestamp"))
    assert {r.fetched_at: r.category for r in got.collect()} == {day(2): "adult", day(4): "spam", day(6): None}


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.com", datetime(2024, 1, 1))], "page_id long, url string, fetched_at timestamp")
    none = spark.createDataFrame([], "pattern string, category string, listed boolean, changed_at timestamp")
    assert [r.blocked for r in judge_captures(captures, none).collect()] == [False]
    assert judge_captures(captures.filter("false"), none).count() == 0
