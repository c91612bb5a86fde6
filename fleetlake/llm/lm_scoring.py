"""Log probabilities of documents under a subword language model.

The vocabulary of an existing tokenizer gives the pieces.  A word has many segmentations
into pieces; its probability is the sum over all of them, found by a forward recursion
over its bytes.  Pieces never span white space, so a document's probability is the
product over its words, and each distinct word of the corpus is worked out once.

1. One pass over the texts cuts them into words.  Tasks number the words of a few
   megabytes of text at a time and keep each document as a list of these numbers.
2. The distinct words of all documents, with their counts, are merged by buckets.
3. Expectation maximisation over all counted words estimates how likely each piece is.
4. Each chunk of documents gets back one count and one probability per distinct word.

A word that half the corpus uses is one entry per chunk, so no key is hot.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetlake.llm.storage import materialise
from fleetlake.llm.words import FIRST_BASE, hash_words, mix, texts_as_bytes

CHUNK_SCHEMA = ("chunk string, bucket long, words array<binary>, counts array<long>, places binary, "
                "doc_ids array<long>, held_out array<boolean>, sizes array<long>, entries binary")
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: The word that stands for the end of a document; real words are never empty.
END = b""
#: The mark with which the vocabulary file writes a space.
SPACE = "▁"


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a vocabulary file in their order: the end of a document, all single bytes, then longer pieces.

    A piece that starts a word begins with a space.  Control symbols are left out.
    """
    vocabulary = SentencePieceProcessor(model_file=path)
    found = [vocabulary.id_to_piece(i).replace(SPACE, " ").encode() for i in range(vocabulary.get_piece_size())
             if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    longer = [p for p in dict.fromkeys(found) if len(p) > 1 and b" " not in p[1:]]
    return [END, *(bytes([b]) for b in range(256)), *longer]


class Lattice:
    """All segmentations of words into pieces; ``log_p`` holds each piece's natural log probability."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray | None = None):
        self.size = len(pieces)
        # Before anything is learned, a piece is the less likely the later the vocabulary lists it.
        first = 1 / np.arange(2.0, self.size + 2)
        self.log_p = np.log(first / first.sum()) if log_p is None else log_p
        self.longest = max(map(len, pieces))
        keys = mix(np.array([hash_bytes(p) for p in pieces[1:]], np.uint64))
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], order + 1
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    def _edges(self, text: np.ndarray) -> np.ndarray:
        """The piece that covers ``length`` bytes from each place of each word, 0 if there is none."""
        rows, width = text.shape
        lengths = min(self.longest, width)
        edges = np.zeros((lengths + 1, width, rows), np.int32)
        h = np.zeros((width, rows), np.uint64)
        byte = text.T.astype(np.uint64) + np.uint64(1)
        for length in range(1, lengths + 1):
            h = h[:width - length + 1] * FIRST_BASE + byte[length - 1:]
            mixed = mix(h)
            near = np.flatnonzero(self.seen[mixed >> np.uint64(44)])
            wanted = mixed.ravel()[near]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            edges[length, :width - length + 1].reshape(-1)[near] = np.where(self.keys[at] == wanted, self.numbers[at], 0)
        return edges

    def _groups(self, words: list[bytes], cells: int = 1 << 18):
        """Words of similar length in matrices of bounded size; bytes after a word's end are 0 and match no piece."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")[::-1][:np.count_nonzero(lengths)]  # the end of a document has no bytes
        at = 0
        while at < len(order):
            width = len(words[order[at]]) + 1
            part = order[at:at + max(cells // width, 1)]
            text = np.frombuffer(b"".join((b" " + words[i]).ljust(width, b"\xff") for i in part), np.uint8)
            yield part, text.reshape(len(part), width), np.array([len(words[i]) + 1 for i in part])
            at += len(part)

    def _forward(self, edges: np.ndarray, width: int) -> np.ndarray:
        log_p = self.log_p.copy()
        log_p[0] = -np.inf  # an edge without a piece
        total = np.full((width + 1, edges.shape[2]), -np.inf)
        total[0] = 0
        for end in range(1, width + 1):
            lengths = np.arange(1, min(end, len(edges) - 1) + 1)
            total[end] = log_sum(total[end - lengths] + log_p[edges[lengths, end - lengths]])
        return total

    def score(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word, summed over all its segmentations."""
        out = np.full(len(words), self.log_p[0])
        for part, text, sizes in self._groups(words):
            out[part] = self._forward(self._edges(text), text.shape[1])[sizes, np.arange(len(part))]
        return out

    def expect(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` copies of the words."""
        used = np.zeros(self.size)
        used[0] = sum(c for w, c in zip(words, counts.tolist()) if not w)
        for part, text, sizes in self._groups(words):
            width, column = text.shape[1], np.arange(len(part))
            edges = self._edges(text)
            before = self._forward(edges, width)
            log_p = self.log_p.copy()
            log_p[0] = -np.inf
            after = np.full((width + 1, len(part)), -np.inf)
            after[sizes, column] = 0
            times, whole = counts[part], before[sizes, column]
            for start in range(width - 1, -1, -1):
                lengths = np.arange(1, min(width - start, len(edges) - 1) + 1)
                pieces = edges[lengths, start]
                paths = log_p[pieces] + after[start + lengths]
                after[start] = np.logaddexp(after[start], log_sum(paths))
                used += np.bincount(pieces.ravel(), (np.exp(before[start] + paths - whole) * times).ravel(), self.size)
        return used


def hash_bytes(piece: bytes) -> int:
    """The polynomial hash that ``Lattice`` also rolls along words."""
    h = 0
    for byte in piece:
        h = (h * int(FIRST_BASE) + byte + 1) % (1 << 64)
    return h


def log_sum(terms: np.ndarray) -> np.ndarray:
    """log(sum(exp(terms))) over the first axis; minus infinity where all terms are."""
    top = terms.max(axis=0)
    safe = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(terms - safe).sum(axis=0)) + safe


def score_documents(docs: DataFrame, vocabulary: str, held_out: Column, rounds: int = 2,
                    chunk_bytes: int = 32 << 20, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Log10 probabilities of all documents, learned from those where ``held_out`` is false.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a piece
    vocabulary.  Words are runs of characters other than the space and tab to carriage
    return, with A-Z in lower case; the end of a document counts as a token.  Returns one
    row per row of ``docs``: doc_id, held_out (null counts as false), n_tokens, n_known
    (tokens seen in training), train_tokens (all tokens of the training documents),
    base_score (from word counts alone, each raised by one) and score (from pieces).  Null
    and empty texts have only their end.  ``rounds`` passes over the distinct words estimate
    the pieces.  A task holds ``chunk_bytes`` of text, unless one text is longer.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_bytes + 1
    chunks = materialise(docs.mapInArrow(_chunks(chunk_bytes, buckets), CHUNK_SCHEMA), "word-chunks")
    asked = chunks.filter("bucket IS NOT NULL")
    lexicon = materialise(asked.select("bucket", "words", "counts").groupBy("bucket")
                          .applyInArrow(_merge, "bucket long, word binary, count long"), "lexicon")
    known = lexicon.filter("count > 0")
    n, v = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    pieces = spark.sparkContext.broadcast(read_pieces(vocabulary))
    log_p = None
    for _ in range(rounds):
        # At most one number per piece of the vocabulary comes back.
        used = np.ones(len(pieces.value))
        for row in known.mapInArrow(_expecter(pieces, log_p), "piece int, used double").groupBy("piece").sum("used").collect():
            used[row[0]] += row[1]
        log_p = np.log(used / used.sum())

    answers = (asked.select("bucket", "chunk", "words", "places").groupBy("bucket").cogroup(lexicon.groupBy("bucket"))
               .applyInArrow(_answerer(pieces, log_p), "chunk string, places binary, known binary, log_p binary"))
    texts = chunks.filter("bucket IS NULL").select("chunk", "doc_ids", "held_out", "sizes", "entries")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_scorer(n, v), SCORE_SCHEMA)


class _Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit integers, their bytes sorted into four planes."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _chunks(chunk_bytes: int, buckets: int):
    """Documents as lists of word numbers, and the chunk's words dealt to the buckets that merge them."""

    def rows(docs: list[tuple]) -> pa.RecordBatch:
        name, places = uuid.uuid4().hex, _Places({END: 0})
        entries, sizes, train = [], [], []
        for _, text, held_out in docs:
            words = text.lower().split()
            numbers = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
            found, times = np.unique(np.append(numbers, 0), return_counts=True)
            entries.append(np.stack([found, times]))
            sizes.append(len(found))
            train.append(np.full(len(found), not held_out))
        found, times = np.concatenate(entries, axis=1)
        counts = np.bincount(found, times * np.concatenate(train), len(places)).astype(np.int64)
        words = pa.array(places, pa.binary())
        bucket = (hash_words(list(places)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        empty = dict.fromkeys(_CHUNKS.names)
        out = [empty | {"chunk": name, "doc_ids": [d[0] for d in docs], "held_out": [d[2] for d in docs], "sizes": sizes,
                        "entries": _pack(np.concatenate([found, times]))}]
        table = [pa.RecordBatch.from_pylist(out, _CHUNKS)]
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            table.append(pa.RecordBatch.from_pydict({
                **{c: pa.nulls(1, _CHUNKS.field(c).type) for c in _CHUNKS.names}, "chunk": [name], "bucket": [bucket[part[0]]],
                "words": pa.ListArray.from_arrays([0, len(part)], words.take(part)),
                "counts": pa.ListArray.from_arrays([0, len(part)], counts[part]), "places": [_pack(part)]}, _CHUNKS))
        return table

    def cut(batches):
        docs, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = texts_as_bytes(part["text"])
                docs += zip(part["doc_id"].to_pylist(), texts, part["held_out"].to_pylist())
                held += sum(map(len, texts))
                if held > chunk_bytes:
                    yield from rows(docs)
                    docs, held = [], 0
        if docs:
            yield from rows(docs)

    return cut


def _merge(table: pa.Table) -> pa.Table:
    """The distinct words of a bucket with their counts over all training documents."""
    flat = pa.table({"word": pc.list_flatten(table["words"]), "count": pc.list_flatten(table["counts"])})
    found = flat.group_by("word").aggregate([("count", "sum")])
    return pa.table({"bucket": pa.repeat(table["bucket"][0], found.num_rows), "word": found["word"], "count": found["count_sum"]})


def _expecter(pieces, log_p: np.ndarray | None):
    def expect(batches):
        lattice = Lattice(pieces.value, log_p)
        used = np.zeros(lattice.size)
        for batch in batches:
            used += lattice.expect(batch["word"].to_pylist(), batch["count"].to_numpy())
        found = np.flatnonzero(used)
        yield pa.record_batch({"piece": pa.array(found, pa.int32()), "used": pa.array(used[found])})

    return expect


def _answerer(pieces, log_p: np.ndarray | None):
    """For each chunk that asked, the counts and log probabilities of its words, in its own order."""

    def answer(asked: pa.Table, lexicon: pa.Table) -> pa.Table:
        words = lexicon["word"].combine_chunks()
        scores = Lattice(pieces.value, log_p).score(words.to_pylist())
        counts = lexicon["count"].to_numpy()
        out = {"chunk": [], "places": [], "known": [], "log_p": []}
        for chunk, list_of_words, places in zip(asked["chunk"].to_pylist(), asked["words"], asked["places"].to_pylist()):
            at = pc.index_in(list_of_words.values, words).to_numpy()
            for name, value in zip(out, (chunk, places, counts[at].tobytes(), scores[at].tobytes())):
                out[name].append(value)
        return pa.table(out, pa.schema([("chunk", pa.string()), *((c, pa.binary()) for c in ("places", "known", "log_p"))]))

    return answer


def _scorer(n: int, v: int):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        places = np.concatenate([_unpack(p) for p in answers["places"].to_pylist()])
        known, log_p = np.empty(len(places), np.int64), np.empty(len(places))
        known[places] = np.concatenate([np.frombuffer(b, np.int64) for b in answers["known"].to_pylist()])
        log_p[places] = np.concatenate([np.frombuffer(b) for b in answers["log_p"].to_pylist()])
        row = texts.to_pylist()[0]
        found, times = _unpack(row["entries"]).reshape(2, -1)
        starts = np.cumsum([0, *row["sizes"][:-1]])
        total = lambda values: np.add.reduceat(values * times, starts)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"]),
                         "n_tokens": np.add.reduceat(times, starts), "n_known": total((known > 0)[found]),
                         "train_tokens": np.full(len(starts), n),
                         "base_score": total(np.log10((known + 1) / (n + v + 1))[found]),
                         "score": total(log_p[found]) / np.log(10)})

    return score


_CHUNKS = pa.schema([("chunk", pa.string()), ("bucket", pa.int64()), ("words", pa.list_(pa.binary())),
                     ("counts", pa.list_(pa.int64())), ("places", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                     ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("entries", pa.binary())])
