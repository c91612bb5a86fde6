"""Round trips through archives, with made-up payloads that look like archives themselves."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.warc import digest, read_archives, record, write_archives


def made_up_pages():
    rng = random.Random(10)
    inner = record("urn:page:999999", "http://x/", b"inner", None, "2000-01-01T00:00:00Z").decode()
    rows = [(i, f"http://h/{i}", "".join(rng.choice("abc\r\n é") for _ in range(rng.randint(0, 3000))), 1) for i in range(300)]
    rows += [(1000 + i, "http://h/ a\nb", f"quotes {i} " + inner * rng.randint(1, 4) + "WARC/1.1\r\n", 1) for i in range(60)]
    rows += [(2000 + i, None, "the same page", 1) for i in range(50)] + [(3000 + i, "u", None, 1) for i in range(5)]
    return rows + [(4000, "u", "", 1), (5000, "u", "x" * 300_000, 1), (5001, "u", inner * 2000, 1), (None, "u", "no id", 1)]


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip(spark, compress):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int").repartition(3)
    found = read_archives(write_archives(pages, compress=compress), part_bytes=20_000).collect()
    assert len(found) == len(rows)
    largest = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(largest.get(html or "", -1), page_id if page_id is not None else -1)
    by_id = {r.record_id: r for r in found}
    for page_id, _, html, _ in rows:
        r, payload = by_id[f"urn:page:{'' if page_id is None else page_id}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        if page_id is None or largest[html or ""] == page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to) == ("revisit", f"urn:page:{largest[html or '']}")


def test_nested_compressed_archives_and_a_broken_end(spark, tmp_path):
    inner = gzip.compress(record("urn:page:7", "u", b"inner", None, "d"))
    outer = [record(f"urn:page:{i}", "u", random.Random(i).randbytes(5000) + inner * 3, None, "d") for i in range(40)]
    data = b"".join(gzip.compress(r, 0) for r in outer)
    (tmp_path / "a.warc.gz").write_bytes(data[:-100])
    files = spark.createDataFrame([(str(tmp_path / "a.warc.gz"), len(data) - 100)], "file string, size long")
    found = read_archives(files, part_bytes=7000)
    assert sorted(r.record_id for r in found.collect()) == sorted(f"urn:page:{i}" for i in range(39))


def test_small_payloads_are_stored_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "u", "aa"), (2, "u", "aa"), (3, "u", "bbbb"), (4, "u", "bbbb")], "page_id long, url string, html string")
    kinds = read_archives(write_archives(pages, revisit_from=3)).groupBy("record_type").count().collect()
    assert {r.record_type: r["count"] for r in kinds} == {"response": 3, "revisit": 1}
    assert read_archives(write_archives(pages.filter(F.lit(False)))).count() == 0


def test_digest():
    assert digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and len(hashlib.sha1().digest()) == 20
