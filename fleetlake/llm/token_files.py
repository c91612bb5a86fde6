"""Token ids of documents in compressed binary files.

A file holds the ids of consecutive documents in blocks of ``BLOCK_IDS``.  A block's
32-bit ids are transposed into four planes, one per byte of the id, and each plane is
compressed with zstandard: the upper bytes are almost constant and vanish.  An index at
the end gives the place of each plane and the length of each document, so a reader can
fetch any range of ids.

Layout: planes; then the compressed index, three little-endian 64-bit arrays (sizes of all
planes, document ids, document lengths); then ``FOOTER``.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.storage import file_system, materialise, new_file
from fleetlake.session import fresh_workspace

BLOCK_IDS = 1 << 16
#: Texts are encoded together up to about this many bytes.
TEXT_BYTES = 8 << 20
#: Offset and size of the index, number of planes, number of documents, and a mark.
FOOTER = struct.Struct("<QQQQ8s")
MARK = b"IDPLANES"
NO_ID = np.iinfo(np.int64).min
#: A word of Latin letters, with the space before it.
WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: The characters by which byte-level tokenizers write bytes that are no visible Latin-1 characters.
BYTE_SIGNS = {b: 256 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
SPACE = chr(BYTE_SIGNS[ord(" ")])


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    return np.isin(np.arange(256), [b for first, last in ranges for b in range(first, last + 1)])


LETTER = _bytes((0x41, 0x5A), (0x61, 0x7A))
SIGN = _bytes((0x21, 0x7E)) & ~LETTER
#: Begins a character that is surely no white space: visible ASCII, and lead bytes that no kind of space has.
VISIBLE = _bytes((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, but each distinct word only once.

    A byte-level tokenizer never joins what lies before a space with a word or sign after it,
    nor a letter with a sign after it, so texts are cut there and the ids of pieces are kept, up
    to about ``remembered`` bytes of memory.  Texts that spell out one of the tokenizer's added
    tokens are encoded whole.
    """

    def __init__(self, definition: str, end_id: int, remembered: int = 80 << 20):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end, self.remembered = np.array([end_id], "<u4").tobytes(), remembered
        self.forget()

    def forget(self) -> None:
        self.known, self.held = {b"": self.end}, 0

    def learn(self, piece: bytes) -> bytes:
        text = piece.decode()
        if WORD.fullmatch(text):  # one word is not split any further: its bytes go to the model as they are
            signs = text.replace(" ", SPACE) if text.isascii() else piece.decode("latin-1").translate(BYTE_SIGNS)
            ids = [token.id for token in self.model.tokenize(signs)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.known[piece] = ids = struct.pack(f"<{len(ids)}I", *ids)
        self.held += 180 + len(piece) + len(ids)
        return ids

    def cut(self, texts: pa.Array) -> pa.Array:
        """The pieces of all texts in a row, with an empty one after each text."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2] or pa.py_buffer(b"")
        signs = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
        starts, ends = bounds[:-1], bounds[1:]
        filled = starts < ends
        inside = np.zeros(len(signs), bool)
        inside[:-1] = (signs[:-1] == ord(" ")) & VISIBLE[signs[1:]]
        inside[1:] |= LETTER[signs[:-1]] & SIGN[signs[1:]]
        # What follows the last space of a text is another text.
        inside[ends[filled] - 1 - bounds[0]] = inside[starts[filled] - bounds[0]] = False
        cuts = np.flatnonzero(inside) + bounds[0]
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if whole.any():
            cuts = cuts[~whole[np.searchsorted(bounds, cuts, "right") - 1]]
        cuts = np.sort(np.concatenate([cuts, starts[filled], ends, ends[-1:]]))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data])

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id after it, and each text's number of ids."""
        if self.held > self.remembered:
            self.forget()
        pieces = self.cut(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        distinct = pieces.dictionary_encode()
        words = distinct.dictionary.to_pylist()
        known = self.known.get
        ids = pa.array([known(w) or self.learn(w) for w in words], pa.large_binary()).take(distinct.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[1:] // 4
        last = np.frombuffer(pieces.buffers()[1], np.int64)
        return np.frombuffer(ids.buffers()[2], "<u4")[:ends[-1]], np.diff(ends[last[1:] == last[:-1]], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(definition: str, end_id: int) -> WordEncoder:
    """One encoder per tokenizer and Python worker: what it remembers serves later tasks too."""
    return WordEncoder(definition, end_id)


class TokenWriter:
    def __init__(self, stream):
        self.stream, self.offset = stream, 0
        self.planes, self.doc_ids, self.lengths = [], [], []
        self.waiting = np.empty(0, np.uint32)
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.lengths.append(lengths)
        self.waiting = np.concatenate([self.waiting, ids])
        full = len(self.waiting) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, full, BLOCK_IDS):
            self._write_block(self.waiting[at:at + BLOCK_IDS])
        self.waiting = self.waiting[full:]

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T:
            packed = self.compressor.compress(plane.tobytes())
            self.stream.write(packed)
            self.planes.append(len(packed))
            self.offset += len(packed)

    def close(self) -> None:
        if len(self.waiting):
            self._write_block(self.waiting)
        doc_ids, lengths = np.concatenate(self.doc_ids), np.concatenate(self.lengths)
        index = self.compressor.compress(b"".join(np.asarray(x, "<i8").tobytes() for x in (self.planes, doc_ids, lengths)))
        self.stream.write(index)
        self.stream.write(FOOTER.pack(self.offset, len(index), len(self.planes), len(doc_ids), MARK))


class TokenReader:
    """Random access to the ids of one file."""

    def __init__(self, source, size: int):
        self.source = source
        at, length, planes, docs, mark = FOOTER.unpack(self._read(size - FOOTER.size, FOOTER.size))
        if mark != MARK:
            raise ValueError("not a token file")
        self.decompressor = zstandard.ZstdDecompressor()
        index = np.frombuffer(self.decompressor.decompress(self._read(at, length)), "<i8")
        self.ends = np.cumsum(index[:planes])
        self.doc_ids, self.lengths = index[planes:planes + docs], index[planes + docs:]

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def block(self, number: int) -> np.ndarray:
        """The ids of one block."""
        cuts = [int(self.ends[4 * number - 1]) if number else 0, *map(int, self.ends[4 * number:4 * number + 4])]
        packed = self._read(cuts[0], cuts[4] - cuts[0])
        planes = [np.frombuffer(self.decompressor.decompress(packed[a - cuts[0]:b - cuts[0]]), np.uint8)
                  for a, b in zip(cuts, cuts[1:])]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids at positions ``first`` (included) to ``last`` (excluded)."""
        if first >= last:
            return np.empty(0, "<u4")
        start = first // BLOCK_IDS
        parts = [self.block(n) for n in range(start, (last - 1) // BLOCK_IDS + 1)]
        return np.concatenate(parts)[first - start * BLOCK_IDS:last - start * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int, int, bytes]]:
        """Per document its id, its first position and its ids as little-endian 32-bit integers, block by block."""
        held, base, at = np.empty(0, "<u4"), 0, 0
        number = 0
        for doc_id, length in zip(self.doc_ids.tolist(), self.lengths.tolist()):
            parts = [held[at - base:]]
            have = len(parts[0])
            while have < length:
                parts.append(self.block(number))
                number += 1
                have += len(parts[-1])
            if len(parts) > 1:
                held, base = np.concatenate(parts), at
            yield doc_id, at, held[at - base:at - base + length].tobytes()
            at += length


def write_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write one file per range of ids.

    ``tokenizer`` is the path of a byte-level tokenizer definition, read once on the driver.
    Each document's ids are followed by ``end_id``; null texts count as empty and rows
    without an id come first.  Files go to ``folder`` (default: the shared folder).
    Returns the files: file, start (number of ids in all files before), n_tokens,
    n_documents.
    """
    spark = docs.sparkSession
    folder = folder or fresh_workspace(spark, "tokens")
    with open(tokenizer, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    def write(batches):
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder = word_encoder(definition.value, end_id)
        total = documents = 0
        with new_file(folder, ".ids") as (name, stream):
            writer = TokenWriter(stream)
            for batch in (b for many in ([first], batches) for b in many):
                rows = max(1, batch.num_rows * TEXT_BYTES // (batch.nbytes + 1))
                for at in range(0, batch.num_rows, rows):
                    part = batch.slice(at, rows)
                    ids, lengths = encoder.encode(part["text"])
                    writer.add(part["doc_id"].fill_null(NO_ID).to_numpy(), ids, lengths)
                    total, documents = total + len(ids), documents + part.num_rows
            writer.close()
        yield pa.record_batch({"file": pa.array([f"{folder}/{name}"]), "first_id": first["doc_id"][:1],
                               "n_tokens": pa.array([total]), "n_documents": pa.array([documents])})

    ranges = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = materialise(ranges.mapInArrow(write, "file string, first_id long, n_tokens long, n_documents long"), "files")
    # One row per file, so the running sum over them is small.
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens", "n_documents")


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the files (file, start): doc_id, start (ids of all documents before it) and ids.

    ``ids`` holds little-endian 32-bit integers.  A task reads one file block by block.
    """

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                system, name = file_system(path)
                with system.open_input_file(name) as source:
                    rows, held = [], 0
                    for doc_id, at, ids in TokenReader(source, source.size()).documents():
                        rows.append((None if doc_id == NO_ID else doc_id, start + at, ids))
                        held += len(ids)
                        if held > 8 << 20:
                            yield _documents(rows)
                            rows, held = [], 0
                    yield _documents(rows)

    spread = files.select("file", "start").repartition(max(files.count(), 1), "file")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch({"doc_id": pa.array(columns[0], pa.int64()), "start": pa.array(columns[1], pa.int64()),
                            "ids": pa.array(columns[2], pa.binary())})
