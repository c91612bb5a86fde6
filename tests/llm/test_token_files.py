"""Round trips through token files, against the tokenizer itself."""

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlake.llm.token_files import BLOCK_IDS, TokenReader, TokenWriter, WordEncoder, read_tokens, write_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(9)
    signs = ["a", "Bc", "é", "ß", "don't", " ", "  ", "\n", "\t", " \n ", "12", "!", "...", "😀", " ", " ", "_x",
             "\x1c", "\x85", "中文", "é", "​", "'s", " 's", "\r\n"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(800)]
    return texts + ["", " ", "x", " lead", "trail ", "an <|endoftext|> inside a text", "word " * 30000]


def test_encoder_equals_the_tokenizer(path):
    tokenizer, texts = Tokenizer.from_file(path), odd_texts()
    with open(path, encoding="utf-8") as source:
        encoder = WordEncoder(source.read(), 0, remembered=500)
    for at in range(0, len(texts), 50):
        ids, lengths = encoder.encode(texts[at:at + 50])
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        for text, part in zip(texts[at:at + 50], parts):
            assert part.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0], text[:80]


def test_words_are_remembered_without_the_signs_after_them(path):
    with open(path, encoding="utf-8") as source:
        encoder = WordEncoder(source.read(), 0)
    encoder.encode(["one two two, two! (two", "", "one"])
    assert set(encoder.known) == {b"", b"one", b" two", b",", b"!", b" (two"}


def test_a_text_is_cut_as_if_it_stood_alone(path):
    with open(path, encoding="utf-8") as source:
        encoder = WordEncoder(source.read(), 0)
    texts = ["a  ", "b", "", " ", "c \n ", ",d", "e"]
    pieces = encoder.cut(pa.array(["skipped", *texts, None]).slice(1))
    assert pieces.to_pylist() == [b"a  ", b"", b"b", b"", b"", b" ", b"", b"c \n ", b"", b",d", b"", b"e", b"", b""]


def test_any_range_of_a_file():
    rng = np.random.default_rng(1)
    lengths = np.array([0, 1, BLOCK_IDS, 5, 3 * BLOCK_IDS + 7, 100])
    ids = rng.integers(0, 2**32, lengths.sum(), dtype=np.uint32)
    writer = TokenWriter(stream := io.BytesIO())
    writer.add(np.arange(6), ids, lengths)
    writer.close()
    reader = TokenReader(stream, len(stream.getvalue()))
    for first, last in [(0, 1), (0, len(ids)), (BLOCK_IDS - 1, BLOCK_IDS + 1), (7, 7), (len(ids) - 3, len(ids))]:
        assert reader.ids(first, last).tolist() == ids[first:last].tolist()
    assert b"".join(d[2] for d in reader.documents()) == ids.tobytes()


def test_round_trip_in_order_of_ids(spark, path):
    texts = odd_texts()
    rows = [(i * 7 % 1000 - 100, t, 1) for i, t in enumerate(texts)] + [(5000, None, 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    found = sorted(read_tokens(write_tokens(docs, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    tokenizer, text, start = Tokenizer.from_file(path), {r[0]: r[1] for r in rows}, 0
    for r in found:
        want = [*tokenizer.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.start == start
        start += len(want)


def test_empty_table(spark, path):
    assert read_tokens(write_tokens(spark.createDataFrame([], "doc_id long, text string"), path)).count() == 0
