"""Finding benchmark test items inside training documents, edited copies included.

1. Seeds are pairs of neighbouring words of a test item; in a document, one other word may
   stand between the two.  However a copy is edited, if its alignment reaches ``min_score``
   then about a third of the item's pairs survive (see ``surviving_pairs``).  So an item needs
   only its rarest pairs as seeds, as many as leave ``SEED_HITS`` of them in any such copy.
2. Documents are searched for places where an item has that many seeds close together.
3. There, passage and item are compared by the words they have in common, which bound the
   score from above, and where the bound allows it aligned with Smith-Waterman over words.

No copy is lost, however regular its edits and however many documents hold it.  Words are
compared in lower case without punctuation.  In scripts written without spaces each
character is a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialise
from fleetlake.llm.words import FIRST_BASE, hash_words, mix

#: Thai and Lao, Burmese, Khmer, Japanese kana, Chinese characters.
UNSPACED = ("\u0e01-\u0edf\u1000-\u109f\u1780-\u17d3\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
SCORE_SCHEMA = "doc_id long, item_id long, start int, end int, score double"
#: Seeds that must stand close together before a passage is looked at.
SEED_HITS = 3
#: Items with fewer words identify nothing: any text may say "yes" or "New York".
FEWEST_WORDS = 3
#: An edited copy must agree with its item in at least so many words, and with a shorter item in all of them.
AGREEING_WORDS = 6


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.5, block_bytes: int = 8 << 20) -> DataFrame:
    """The (document, test item) pairs in which the document holds the item or an edited copy of it.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``.
    Returns doc_id, item_id, the aligned range of document words (start, end) and the
    score, the alignment's share of a full copy's score; one row per pair, its best
    alignment.  A score of ``min_score`` (0.5 or more) is needed, and more for items of under
    ``AGREEING_WORDS / min_score`` words.  Null texts match nothing, nor do items too short
    to identify a copy (see ``unsearchable_items``); rows without an id are left out.  Test
    items are a stated query set: they are read in blocks of about ``block_bytes`` of text and
    each block is compared with all documents, so what a task holds of them is bounded.
    """
    if min_score < 0.5:
        raise ValueError("copies that score below 0.5 may keep no pair of words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()
    items = (items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .dropna().distinct())
    items = materialise(items.withColumn("block", F.xxhash64("item_id", "text")), "items")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = None
    for number in range(blocks):
        texts = items.filter(F.pmod("block", F.lit(blocks)) == number).toLocalIterator()
        index = docs.sparkSession.sparkContext.broadcast(SeedIndex([(i.item_id, item_words(i.text)) for i in texts], min_score))
        leaks = docs.mapInArrow(_searcher(index), SCORE_SCHEMA)
        found = leaks if found is None else found.unionByName(leaks)
    best = F.max_by(F.struct("start", "end", "score"), F.struct("score", -F.col("start"), -F.col("end"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def unsearchable_items(items: DataFrame) -> DataFrame:
    """The test items with too few words to tell a copy from ordinary text."""
    words = F.regexp_count("text", F.lit(WORD.pattern))
    return items.filter(F.coalesce(words, F.lit(0)) < FEWEST_WORDS)


def required_score(words: int, min_score: float) -> float:
    return max(min_score, min(1.0, AGREEING_WORDS / words))


def surviving_pairs(words: int, score: float) -> int:
    """How many neighbouring words of an item still stand next to each other, or one word apart, in a copy.

    Between two matched words of the item, a lost pair costs the alignment a point and a word
    of the item, or two points.  With a score of 0.5 or more, at least (words - 3) / 3 pairs
    are therefore kept; a full copy keeps all.
    """
    return words - 1 if score == 1 else max(math.ceil((words - 3) / 3), 1)


def pair_hashes(words: np.ndarray, apart: int = 1) -> np.ndarray:
    """A hash for each word and the word ``apart`` places after it."""
    return mix(words[:-apart] * FIRST_BASE + words[apart:])


class SeedIndex:
    """The seeds of a block of test items, and for each seed the items it belongs to."""

    def __init__(self, items: list[tuple[int, np.ndarray]], min_score: float):
        self.items = [(i, words) for i, words in items if len(words) >= FEWEST_WORDS]
        self.scores = [required_score(len(words), min_score) for _, words in self.items]
        pairs = [np.unique(pair_hashes(words)).tolist() for _, words in self.items]
        common = Counter(pair for found in pairs for pair in found)
        seeds, owners, hits, reach = [], [], [], []
        for number, (found, score) in enumerate(zip(pairs, self.scores)):
            words = len(self.items[number][1])
            kept = surviving_pairs(words, score)
            # An item that repeats pairs has fewer different ones, so fewer may be left to find.
            kept = max(kept - (words - 1 - len(found)), 1)
            hits.append(min(kept, SEED_HITS))
            reach.append(math.ceil(words * (3 - 2 * score)))  # words that an alignment with this score can cover
            rarest = sorted(found, key=common.__getitem__)[:len(found) - kept + hits[-1]]
            seeds += rarest
            owners += [number] * len(rarest)
        order = np.argsort(np.array(seeds, np.uint64), kind="stable")
        self.seeds, self.first, self.count = np.unique(np.array(seeds, np.uint64)[order], return_index=True, return_counts=True)
        self.owners = np.array(owners, np.int64)[order]
        self.hits, self.reach = np.array(hits, np.int64), np.array(reach, np.int64)

    def passages(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first word, last word) wherever an item has enough seeds close together in ``words``.

        ``ends`` tells where each document's words end; no passage spans two documents.
        """
        if not len(self.seeds) or len(words) < 3:
            return []
        places, items = [], []
        for apart in (1, 2):
            pairs = pair_hashes(words, apart)
            at = np.minimum(np.searchsorted(self.seeds, pairs), len(self.seeds) - 1)
            hit = np.flatnonzero(self.seeds[at] == pairs)
            at = at[hit]
            stop = np.cumsum(self.count[at])
            entry = np.repeat(self.first[at] - stop + self.count[at], self.count[at]) + np.arange(stop[-1] if len(stop) else 0)
            places.append(np.repeat(hit, self.count[at]))
            items.append(self.owners[entry])
        place, item = np.concatenate(places), np.concatenate(items)
        doc = np.searchsorted(ends, place, side="right")
        order = np.lexsort((place, doc, item))
        place, item, doc = place[order], item[order], doc[order]
        last = np.arange(len(place)) + self.hits[item] - 1
        start = np.flatnonzero(last < len(place))
        last = last[start]
        near = (item[last] == item[start]) & (doc[last] == doc[start]) & (place[last] - place[start] <= self.reach[item[start]])
        start, last = start[near], last[near]
        if not len(start):
            return []
        # Places of one item that an alignment could connect are one passage.
        new = np.ones(len(start), bool)
        new[1:] = ((item[start[1:]] != item[start[:-1]]) | (doc[start[1:]] != doc[start[:-1]])
                   | (place[start[1:]] - place[last[:-1]] > self.reach[item[start[1:]]]))
        first = np.flatnonzero(new)
        final = np.append(first[1:], len(start)) - 1
        return list(zip(item[start[first]].tolist(), place[start[first]].tolist(), place[last[final]].tolist()))


def item_words(text: str) -> np.ndarray:
    """Hashes of the lower-cased words of a text."""
    return hash_words([w.encode() for w in WORD.findall(text.lower())])


def _searcher(index):
    """Look through some documents at a time and align each promising passage with its item."""

    def search(batches):
        seeds = index.value
        counted = [np.unique(words, return_counts=True) for _, words in seeds.items]
        for batch in batches:
            out = {"doc_id": [], "item_id": [], "start": [], "end": [], "score": []}
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                hashes = [item_words(text) for text in part["text"].to_pylist()]
                ends = np.cumsum([len(h) for h in hashes])
                words, ids = np.concatenate(hashes), part["doc_id"].to_pylist()
                for number, first, last in seeds.passages(words, ends):
                    doc = int(np.searchsorted(ends, first, side="right"))
                    begin, reach = int(ends[doc]) - len(hashes[doc]), int(seeds.reach[number])
                    start = max(first - reach, begin)
                    passage = words[start:min(last + reach + 2, int(ends[doc]))]
                    if highest_score(passage, counted[number]) < seeds.scores[number]:
                        continue
                    item_id, item = seeds.items[number]
                    score, a, b = local_alignment(passage, item)
                    if score >= seeds.scores[number]:
                        for name, value in zip(out, (ids[doc], item_id, start - begin + a, start - begin + b, score)):
                            out[name].append(value)
            yield pa.record_batch({"doc_id": pa.array(out["doc_id"], pa.int64()), "item_id": pa.array(out["item_id"], pa.int64()),
                                   "start": pa.array(out["start"], pa.int32()), "end": pa.array(out["end"], pa.int32()),
                                   "score": pa.array(out["score"], pa.float64())})

    return search


def highest_score(passage: np.ndarray, item: tuple[np.ndarray, np.ndarray], match: int = 2, miss: int = -1) -> float:
    """A score that no local alignment of passage and item exceeds; ``item`` has the item's sorted words and their counts.

    Words match at most as often as both sides have them.  In the aligned range, each
    passage word that the item lacks costs a mismatch or a gap.
    """
    own, times = item
    place = own.searchsorted(passage)
    place[place == len(own)] = 0
    shared = own[place] == passage
    common = int(np.minimum(np.bincount(place[shared], minlength=len(own)), times).sum())
    total = np.where(shared, match, miss).cumsum()
    before = np.minimum.accumulate(np.concatenate(([0], total[:-1])))
    return min(match * common, int((total - before).max())) / (match * int(times.sum()))


def local_alignment(passage: np.ndarray, item: np.ndarray, match: int = 2, mismatch: int = -1,
                    gap: int = -1) -> tuple[float, int, int]:
    """Smith-Waterman over words: the best local score as a share of a full copy's, and its range in the passage.

    A row of the table is one item word against the whole passage.  Gaps inside a row
    are a running maximum, so a row needs no loop.  Each cell packs its score and where
    its alignment began (earlier is better among equal scores) in one integer.
    """
    if not len(passage) or not len(item):
        return 0.0, 0, 0
    size = len(passage)
    unit = size + 1
    slope = np.arange(size + 1, dtype=np.int64) * gap * unit
    fresh = np.arange(size, -1, -1, dtype=np.int64)
    row, best, end = fresh.copy(), 0, 0
    for word in item:
        step = np.where(passage == word, match, mismatch) * unit
        new = np.maximum(row + gap * unit, fresh)
        new[1:] = np.maximum(new[1:], row[:-1] + step)
        row = np.maximum(np.maximum.accumulate(new - slope) + slope, fresh)
        top = int(row.argmax())
        if row[top] // unit > best // unit:
            best, end = int(row[top]), top
    return best // unit / (match * len(item)), size - best % unit, end
