"""Training samples of bounded size, drawn by the hash of a key so that reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def draw(key: str, share: Column | float) -> Column:
    """True for about ``share`` of the values of ``key``, the same ones every time."""
    return F.pmod(F.xxhash64(F.lit(17), key), F.lit(STEPS)) < share * F.lit(STEPS)


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """All of ``rows``, or about ``bound`` of them if there are more."""
    return rows.filter(draw(key, min(1.0, bound / max(rows.count(), 1))))


def fold(doc_id: str, folds: int = 5) -> Column:
    """The cross-validation fold of a document: crc32 of its id as text, modulo ``folds``; 0 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))
