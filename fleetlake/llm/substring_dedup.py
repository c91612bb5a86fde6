"""Removal of passages that an earlier document already holds.

A window is ``window`` consecutive words of one document.  Words covered by a
window that also starts in a document with a smaller id are removed; windows are
judged on the input, so the result does not depend on the order of the work.

Repeated windows are found level by level.  The first level looks at runs of
about half the window, and of those only at the one with the smallest hash inside
each full window: equal windows hold equal runs, so they always choose the same
one.  Each further level looks at runs of twice the length, up to the full window,
but only inside windows whose run was repeated one level below.  Text that occurs
once drops out at the first level, for about two bytes of shuffle per word.

Documents are dealt into blocks of bounded size.  A block sends each run once,
however many of its documents hold it, so a passage that half the corpus shares is
one entry per block.  Runs of the last level have 128-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import FIRST_BASE, SECOND_BASE, hash_words, run_hashes, texts_as_bytes

KEYS_SCHEMA = "target long, block long, keys binary, keys2 binary, owners binary, shared binary"
KEPT_SCHEMA = "doc_id long, n_words long, removed array<struct<start:int,end:int>>, kept_text string"
LAST_ID = np.iinfo(np.int64).max


def level_lengths(window: int) -> list[int]:
    """Run lengths of the levels: half the window, then doubled up to the window."""
    return [window] if window < 4 else [(window + 1) // 2, window]


def remove_repeated_passages(docs: DataFrame, window: int = 13, block_bytes: int = 8 << 20) -> DataFrame:
    """Each document without the passages that documents with smaller ids hold.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row: doc_id,
    n_words, removed (ranges of word positions, end exclusive) and kept_text (the
    remaining words joined by one space).  A null or empty text has no words.  Rows
    with equal ids do not affect each other; a row without an id is returned whole.
    ``block_bytes`` bounds the text that one task holds, unless one text is longer.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    docs = docs.select(F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))),
                              F.lit(blocks)).alias("block"), "doc_id", "text")
    lengths = level_lengths(window)
    found = None
    for level, length in enumerate(lengths):
        exact = length == window
        below = lengths[level - 1] if level else None
        if found is None:
            sent = docs.groupBy("block").applyInArrow(_sender(blocks, window, length, below, exact), KEYS_SCHEMA)
        else:
            sent = (docs.groupBy("block").cogroup(found.groupBy("block"))
                    .applyInArrow(_sender(blocks, window, length, below, exact), KEYS_SCHEMA))
        found = sent.groupBy("target").applyInArrow(_repeated, KEYS_SCHEMA)
    return (docs.groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(_remover(window), KEPT_SCHEMA))


class _Block:
    """The words of a block's documents in one array, each window inside one document."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = table["doc_id"].combine_chunks()
        self.words = [t.split() for t in texts_as_bytes(table["text"])]
        self.counts = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.hashes = np.concatenate([hash_words(w) for w in self.words] or [np.empty(0, np.uint64)])
        row = np.repeat(np.arange(len(self.words)), self.counts)
        known = ~np.asarray(self.ids.is_null().to_numpy(zero_copy_only=False), bool)
        count = max(len(row) - window + 1, 0)
        inside = row[:count] == row[window - 1:window - 1 + count]
        self.starts = np.flatnonzero(inside & known[row[:count]]) if count else np.empty(0, np.int64)
        ids = self.ids.fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        self.owners = ids[row[self.starts]]

    def chosen(self, window: int, length: int) -> np.ndarray:
        """For each window, the smallest hash of its runs of ``length`` words."""
        runs = run_hashes(self.hashes, length)
        if not len(self.starts):
            return np.empty(0, np.uint64)
        low = runs[self.starts]
        for offset in range(1, window - length + 1):
            np.minimum(low, runs[self.starts + offset], out=low)
        return low

    def keep(self, mask: np.ndarray) -> None:
        self.starts, self.owners = self.starts[mask], self.owners[mask]


def _sender(blocks: int, window: int, length: int, below: int | None, exact: bool):
    """A block's distinct runs of one level, packed by the bucket that compares them."""

    def send(docs: pa.Table, found: pa.Table | None = None) -> pa.Table:
        block = _Block(docs, window)
        if below:
            repeated = _values(found, "keys", np.uint64) if found is not None else np.empty(0, np.uint64)
            block.keep(np.isin(block.chosen(window, below), repeated))
        if exact:
            keys = run_hashes(block.hashes, window)[block.starts]
            second = run_hashes(block.hashes, window, SECOND_BASE)[block.starts]
        else:
            keys, second = block.chosen(window, length), None
        order = np.lexsort((block.owners, keys) if second is None else (block.owners, second, keys))
        keys, owners = keys[order], block.owners[order]
        second = None if second is None else second[order]
        new = _changes(keys, second)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(keys)) - 1
        shared = owners[first] != owners[last] if len(first) else np.empty(0, bool)
        keys, owners = keys[first], owners[first]
        bucket = keys % np.uint64(blocks)
        place = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[place], prepend=np.uint64(blocks)))
        this = docs["block"][0].as_py() if docs.num_rows else 0
        rows = []
        for part in np.split(place, cuts[1:]) if len(place) else []:
            rows.append({"target": int(bucket[part[0]]), "block": this, "keys": keys[part].tobytes(),
                         "keys2": second[first][part].tobytes() if exact else None,
                         "owners": owners[part].tobytes() if exact else None,
                         "shared": np.packbits(shared[part]).tobytes()})
        return pa.Table.from_pylist(rows, schema=_KEYS)

    if below:
        return lambda docs, found: send(docs, found)
    return lambda docs: send(docs)


def _changes(keys: np.ndarray, second: np.ndarray | None) -> np.ndarray:
    """True where a sorted key differs from the one before it."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    if second is not None:
        new[1:] |= second[1:] != second[:-1]
    return new


def _repeated(table: pa.Table) -> pa.Table:
    """Of the runs in one bucket, those held by several documents, sent back to their blocks with the smallest id."""
    rows = table.to_pylist()
    sizes = [len(r["keys"]) // 8 for r in rows]
    keys = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows])
    exact = rows[0]["keys2"] is not None
    second = np.concatenate([np.frombuffer(r["keys2"], np.uint64) for r in rows]) if exact else None
    owners = np.concatenate([np.frombuffer(r["owners"], np.int64) for r in rows]) if exact else None
    shared = np.concatenate([np.unpackbits(np.frombuffer(r["shared"], np.uint8), count=n).astype(bool)
                             for r, n in zip(rows, sizes)])
    order = np.argsort(keys, kind="stable") if second is None else np.lexsort((second, keys))
    first = np.flatnonzero(_changes(keys[order], None if second is None else second[order]))
    groups = np.diff(np.append(first, len(keys)))
    several = np.repeat((groups > 1) | np.logical_or.reduceat(shared[order], first), groups)
    several_at = np.empty(len(keys), bool)
    several_at[order] = several
    if exact:
        smallest = np.empty(len(keys), np.int64)
        smallest[order] = np.repeat(np.minimum.reduceat(owners[order], first), groups)
        several_at &= shared | (owners > smallest)  # else the block's only holder is the first of all
    out, at = [], 0
    for r, n in zip(rows, sizes):
        pick = np.flatnonzero(several_at[at:at + n]) + at
        at += n
        if len(pick):
            out.append({"target": r["target"], "block": r["block"], "keys": keys[pick].tobytes(),
                        "keys2": second[pick].tobytes() if exact else None,
                        "owners": smallest[pick].tobytes() if exact else None, "shared": None})
    return pa.Table.from_pylist(out, schema=_KEYS)


def _remover(window: int):
    def remove(docs: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(docs, window)
        keys, second = _values(found, "keys", np.uint64), _values(found, "keys2", np.uint64)
        owners = _values(found, "owners", np.int64)
        order = np.lexsort((second, keys))
        keys, second, owners = keys[order], second[order], owners[order]
        covered = np.zeros(len(block.hashes) + 1, np.int64)
        if len(keys) and len(block.starts):
            mine = run_hashes(block.hashes, window)[block.starts]
            near = np.isin(mine, keys)
            block.keep(near)
            mine, also = mine[near], run_hashes(block.hashes, window, SECOND_BASE)[block.starts]
            at = np.searchsorted(keys, mine)
            gone = np.zeros(len(mine), bool)
            # Several 128-bit hashes can share their first half; each is looked at in turn.
            while len(at) and (open_ := (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == mine)).any():
                spot = np.minimum(at, len(keys) - 1)
                gone |= open_ & (second[spot] == also) & (owners[spot] < block.owners)
                at = at + 1
            np.add.at(covered, block.starts[gone], 1)
            np.add.at(covered, block.starts[gone] + window, -1)
        dropped = np.cumsum(covered[:-1]) > 0
        removed, kept, at = [], [], 0
        for words in block.words:
            cut = dropped[at:at + len(words)]
            at += len(words)
            if cut.any():
                edges = np.flatnonzero(np.diff(np.concatenate(([0], cut.view(np.int8), [0]))))
                removed.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                words = [w for w, c in zip(words, cut.tolist()) if not c]
            else:
                removed.append([])
            kept.append(b" ".join(words))
        return pa.table({"doc_id": block.ids, "n_words": block.counts, "removed": pa.array(removed, _SPANS),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return remove


def _values(found: pa.Table, name: str, kind) -> np.ndarray:
    parts = [np.frombuffer(b, kind) for b in found[name].to_pylist() if b is not None]
    return np.concatenate(parts) if parts else np.empty(0, kind)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_KEYS = pa.schema([("target", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("keys2", pa.binary()),
                   ("owners", pa.binary()), ("shared", pa.binary())])
