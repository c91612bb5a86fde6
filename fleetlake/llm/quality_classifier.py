"""A quality score learned from trusted good texts and unlabelled text alone.

Positive-unlabelled learning: with the share of good texts (the class prior) known, the
risk on bad texts follows from the unlabelled ones minus the good ones among them.
The model minimises this risk with its bad part held at or above zero, which keeps it
from overfitting.  The prior is estimated from how far the scores of unlabelled texts
fall behind those of trusted ones.

Features describe form, not content: which kinds of characters follow each other, and
how much of the text repeats.  They are computed over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.sampling import bounded_sample
from fleetlake.llm.words import hash_words, run_hashes, texts_as_bytes

#: Kinds of bytes; each group is one kind, all other bytes are kind 0.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".", b",;:",
         b"!?", b"'\"()-", b"#*$%&", b"|<>", b"@/\\_=+~^[]{}`", bytes(range(128, 192)), bytes(range(192, 256)))
KIND = np.zeros(256, np.int64)
for _number, _group in enumerate(KINDS, 1):
    KIND[list(_group)] = _number
SIZE = (len(KINDS) + 1) ** 2 + 5


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of pairs of character kinds, and shares of repeated words, runs and lines."""
    out = np.zeros(SIZE, np.float32)
    kinds = KIND[np.frombuffer(text, np.uint8)]
    if len(kinds) > 1:
        pairs = np.bincount(kinds[:-1] * (len(KINDS) + 1) + kinds[1:], minlength=SIZE - 5)
        out[:-5] = np.sqrt(pairs / (len(kinds) - 1))
    words = hash_words(text.split())
    if len(words):
        runs, lines = run_hashes(words, 3), [x for x in text.split(b"\n") if x.strip()]
        out[-5:] = (len(np.unique(words)) / len(words), len(np.unique(runs)) / max(len(runs), 1),
                    len(set(lines)) / len(lines), np.log1p(len(words)) / 10, len(text) / len(words) / 20)
    return out


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_with_one((rows - self.mean) / self.scale) @ self.weights, -50, 50)))


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])


def _sample(docs: DataFrame) -> np.ndarray:
    def measure(batches):
        for batch in batches:
            rows = [features(t).tobytes() for t in texts_as_bytes(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": pa.array(rows, pa.binary())})

    found = docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, features binary").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("features", "ascending")])
    return np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(-1, SIZE)


def train(docs: DataFrame, trusted: DataFrame, sample: int = 10_000, prior: float | None = None) -> QualityModel:
    """Learn from ``docs`` (doc_id, text), of which those in ``trusted`` (doc_id) are known to be good.

    The model is fitted on about ``sample`` trusted and ``sample`` unlabelled texts, or all
    if there are fewer; that bounds what the driver holds and what is broadcast.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = bounded_sample(trusted.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct(), "doc_id", sample)
    good = _sample(docs.join(F.broadcast(ids), "doc_id", "left_semi"))
    mixed = _sample(bounded_sample(docs, "doc_id", sample))
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(SIZE, np.float32), np.ones(SIZE, np.float32), np.zeros(SIZE + 1), 0.5)
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 1e-3
    good, mixed = _with_one((good - mean) / scale), _with_one((mixed - mean) / scale)
    if prior is None:
        prior = estimate_prior(good, mixed)
    return QualityModel(mean, scale, minimise_risk(good, mixed, prior), prior)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts among ``mixed``.

    A model that tells trusted from unlabelled texts is fitted on one half.  On the
    other half, the share of unlabelled texts above a score, divided by that of
    trusted ones, is never below the prior but for chance; its least value is taken.
    """
    weights = minimise_risk(good[::2], mixed[::2], 0.5, told_apart=True)
    good, mixed = np.sort(good[1::2] @ weights), np.sort(mixed[1::2] @ weights)
    if not len(good) or not len(mixed):
        return 0.5
    above = 1 - np.arange(len(good)) / len(good)
    mixed_above = 1 - np.searchsorted(mixed, good) / len(mixed)
    doubt = np.sqrt(1 / len(good)) + np.sqrt(1 / len(mixed))
    ratio = (mixed_above + doubt * above * (1 - above)) / above
    return float(np.clip(ratio[above > 0.2].min(), 0.05, 0.98))


def minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float, told_apart: bool = False, steps: int = 600,
                  rate: float = 0.03, penalty: float = 1e-4) -> np.ndarray:
    """Weights of least non-negative positive-unlabelled logistic risk, by Adam.

    With ``told_apart`` all unlabelled texts count as bad instead.
    """
    w, first, second = np.zeros(good.shape[1]), np.zeros(good.shape[1]), np.zeros(good.shape[1])
    chance = lambda rows: 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
    for step in range(1, steps + 1):
        p, u = chance(good), chance(mixed)
        on_good = prior * ((p - 1) @ good) / len(good)
        on_bad = (u @ mixed) / len(mixed)
        if not told_apart:
            on_bad = on_bad - prior * (p @ good) / len(good)
            bad_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
            if bad_risk < 0:
                on_good, on_bad = 0.0, -on_bad
        gradient = on_good + on_bad + penalty * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): score, the probability that the text is good; null counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            rows = np.array([features(t) for t in texts_as_bytes(batch["text"])], np.float32).reshape(-1, SIZE)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.value.scores(rows), pa.float64())})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))
