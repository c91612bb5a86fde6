"""Language identification by sparse multinomial logistic regression on character n-grams.

A text's features are its runs of one to three letters, hashed into ``buckets`` and
weighted by TF-IDF; document frequencies are counted over all documents.  The model is
trained with follow-the-regularised-leader and an elastic-net penalty on a bounded
sample of labelled texts, and its probabilities are calibrated with a temperature on
texts of the sample that it did not learn from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.sampling import draw

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def gram_counts(text: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's character n-grams and how often each occurs; nothing if it has no letter."""
    letters = NOT_LETTERS.sub(" ", f" {text.lower()} ")
    if not any(map(str.isalpha, letters)):  # signs such as one half are no letters either
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x110000) + codes[1:]
    triples = pairs[:-1] * np.uint64(0x110000) + codes[2:]
    grams = np.concatenate([codes, pairs, triples]) * np.uint64(0x9E3779B97F4A7C15)
    counts = np.bincount((grams >> np.uint64(40)).astype(np.int64) % buckets, minlength=buckets)
    present = np.flatnonzero(counts)
    return present, counts[present]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, present: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return tf_idf(present, counts, self.idf) @ self.weights[present] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        present, counts = gram_counts(text or "", len(self.idf))
        if not len(present) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(self.logits(present, counts) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def tf_idf(present: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = counts * idf[present]
    return values / np.sqrt(values @ values)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, buckets: int) -> np.ndarray:
    """In how many documents each bucket occurs; every task sends one sum per bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                total[gram_counts(text, buckets)[0]] += 1
        yield pa.record_batch({"bucket": np.arange(buckets), "documents": total})

    found = (docs.select("text").dropna().mapInArrow(count, "bucket long, documents long")
             .groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["documents"].to_numpy()
    return out


def train(docs: DataFrame, per_language: int = 1000, buckets: int = 1 << 14, rounds: int = 3, alpha: float = 0.5,
          l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) with a text and a lang.

    Document frequencies come from all rows.  The weights come from a sample of about
    ``per_language`` rows of each language, which is what the driver holds.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    labelled = docs.dropna(subset=["text", "lang"])
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().toLocalIterator()}
    idf = document_frequencies(docs, buckets)
    idf = np.log((1 + idf.max(initial=0)) / (1 + idf)) + 1
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for n in languages for x in (n, min(1.0, per_language / sizes[n]))]) if sizes else None

    def features(batches):
        for batch in batches:
            rows = [gram_counts(t, buckets) for t in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                   "present": pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                                   "counts": pa.array([r[1] for r in rows], pa.list_(pa.int64()))})

    model = LanguageModel(languages, idf, np.zeros((buckets, len(languages))), np.zeros(len(languages)))
    if not languages:
        return model
    sample = (labelled.filter(draw("doc_id", share[F.col("lang")])).select(F.col("doc_id").cast("long"), "text", "lang")
              .mapInArrow(features, "doc_id long, lang string, present array<long>, counts array<long>").toArrow())
    sample = sample.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    number = {name: i for i, name in enumerate(languages)}
    rows = [(np.array(p), np.array(c), number[n]) for p, c, n in
            zip(*(sample[k].to_pylist() for k in ("present", "counts", "lang"))) if p]
    order = np.random.default_rng(7).permutation(len(rows))
    held = [rows[i] for i in order[:len(rows) // 5]]
    weights, bias = follow_the_leader([rows[i] for i in order[len(rows) // 5:]], model, rounds, alpha, l1, l2)
    model = LanguageModel(languages, idf, weights, bias)
    return LanguageModel(languages, idf, weights, bias, calibrate(model, held))


def follow_the_leader(rows: list, model: LanguageModel, rounds: int, alpha: float, l1: float,
                      l2: float) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal, one text at a time: weights stay zero until their summed gradient exceeds ``l1``."""
    size, kinds = len(model.idf), len(model.languages)
    z, n = np.zeros((size + 1, kinds)), np.zeros((size + 1, kinds))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / alpha + l2)

    for _ in range(rounds):
        for present, counts, label in rows:
            at = np.append(present, size)
            x = np.append(tf_idf(present, counts, model.idf), 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = np.outer(x, error)
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    found = weights(slice(None))
    return found[:-1], found[-1]


def calibrate(model: LanguageModel, held: list) -> float:
    """The temperature under which the held-back texts are likeliest."""
    if not held:
        return 1.0
    logits = np.array([model.logits(p, c) for p, c, _ in held])
    labels = np.array([label for _, _, label in held])
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): lang_pred and score, its probability.

    A text that is null or has no letter is ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = [model.value.predict(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array([f[0] for f in found], pa.string()),
                                   "score": pa.array([f[1] for f in found], pa.float64())})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
