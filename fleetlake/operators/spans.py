"""Counting spans of time by where they begin and end.

How many spans begin before one instant and end before another is told without comparing
each question with each span.  Whole hours are counted from one row per pair of hours, and
only the hours of the two instants are looked at closely.  So the work grows with the number
of spans plus that of questions, and a busy group spreads over as many tasks as it has hours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUR = 3_600_000_000  # microseconds


def hour_of(c: str) -> Column:
    """The start of the hour of a time in microseconds."""
    return F.col(c) - F.pmod(F.col(c), F.lit(HOUR))


def group_starts(table: pa.Table, group: Sequence[str]) -> np.ndarray:
    """Whether each row of a sorted table is the first of its group."""
    first = np.zeros(len(table), bool)
    first[:1] = True
    for name in group:
        column = table[name].combine_chunks()
        first[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return first


def whole_groups(batches: Iterable[pa.RecordBatch], group: Sequence[str]) -> Iterator[pa.Table]:
    """Tables that hold whole groups, from sorted batches; a task keeps one batch and one group."""
    held = []
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            last = [held[-1].slice(len(held[-1]) - 1)] if held else []
            starts = np.flatnonzero(group_starts(pa.concat_tables([*last, table]), group)[len(last):])
            if starts.size:
                done = pa.concat_tables([*held, table.slice(0, starts[-1])])
                held, table = [], table.slice(starts[-1])
                if len(done):
                    yield done.combine_chunks()
            held.append(table)
    if held:
        yield pa.concat_tables(held).combine_chunks()


def weight_below(values: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The weight of those of ``values[low:high]`` that are under ``limit``, for arrays of such questions.

    ``values`` are the numbers from 0 in any order.  They are sorted bit by bit, and the
    ranges follow them.
    """
    total = np.zeros(len(limit), "int64")
    for bit in reversed(range(len(values).bit_length())):
        zero = (values >> bit & 1) == 0
        zeros, weight = np.r_[0, np.cumsum(zero)], np.r_[0, np.cumsum(np.where(zero, weights, 0))]
        above = (limit >> bit & 1) == 1
        total += np.where(above, weight[high] - weight[low], 0)
        low, high = (np.where(above, zeros[-1] + i - zeros[i], zeros[i]) for i in (low, high))
        values, weights = (np.concatenate([a[zero], a[~zero]]) for a in (values, weights))
    return total


def _answer(table: pa.Table, group: Sequence[str]) -> pa.Table:
    """The questions among the rows of whole groups, with ``n``."""
    number = lambda name, null=0: table[name].fill_null(null).to_numpy()
    asks, n = table["n"].is_null().to_numpy(), number("n")
    since, until, within = number("since", np.iinfo("int64").min), number("until"), number("within", False)
    start = np.maximum.accumulate(np.where(group_starts(table, group), np.arange(len(table)), 0))
    before = np.cumsum(~asks) - ~asks  # spans that stand before each row
    early = np.cumsum(~asks & (since < number("hour")))
    low = before[start] + np.where(within, early - np.where(start > 0, early[start - 1], 0), 0)
    ends = until[~asks]
    order = np.argsort(ends, kind="stable")
    rank = np.empty(len(ends), "int64")
    rank[order] = np.arange(len(ends))
    limit = np.searchsorted(ends[order], np.where(within, until - until % HOUR, until)[asks])
    found = weight_below(rank, n[~asks], low[asks], before[asks], limit)
    answered = table.filter(pa.array(asks))
    return answered.set_column(answered.column_names.index("n"), "n", pa.array(found))


def _answers(spans: DataFrame, questions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Answer the questions of each (keys, hour) from its spans; one ``within`` the hour leaves out spans from earlier hours."""
    group, columns = [*keys, "hour"], [*questions.columns, "n"]
    rows = questions.withColumn("n", F.lit(None).cast("bigint")).unionByName(spans, allowMissingColumns=True)
    # At equal times questions come first, so that only spans that began earlier stand before them.
    ordered = rows.repartition(F.xxhash64(*group)).sortWithinPartitions(*group, "since", "n")

    def answer(batches):
        for table in whole_groups(batches, group):
            yield from _answer(table, group).select(columns).to_batches()

    return ordered.mapInArrow(answer, T.StructType([T.StructField(f.name, f.dataType) for f in rows.select(columns).schema]))


def count_spans(spans: DataFrame, questions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many spans of the same ``keys`` begin before ``since`` and end before ``until``, for each of ``questions``.

    ``spans`` holds the keys, since (null: from the beginning), until (not before since) and n,
    how often the span counts.  Times are in microseconds, and keys are never null.  Returns
    the questions with all their columns and ``n``, in several rows per question that add up.
    """
    hours = [hour_of(c).alias(c) for c in ("since", "until")]
    no = [F.lit(0).cast("bigint").alias("hour"), F.lit(False).alias("within")]
    pairs = spans.groupBy(*keys, *hours).agg(F.sum("n").alias("n")).withColumn("hour", no[0])
    whole = _answers(pairs, questions.select(*keys, *hours).distinct().select("*", *no), keys)
    whole = whole.select(*keys, F.col("since").alias("since_hour"), F.col("until").alias("until_hour"), "n")
    whole = (questions.withColumn("since_hour", hour_of("since")).withColumn("until_hour", hour_of("until"))
             .join(whole, [*keys, "since_hour", "until_hour"]).select(*questions.columns, "n"))
    close = spans.select("*", F.explode(F.array_distinct(F.array_compact(F.array(*hours)))).alias("hour"))
    parts = F.array(*[F.struct(hour_of(c).alias("hour"), F.lit(c == "since").alias("within")) for c in ("since", "until")])
    asked = questions.select("*", F.inline(parts)).filter(~F.col("within") | (F.col("hour") < hour_of("until")))
    return whole.unionByName(_answers(close, asked, keys).select(*questions.columns, "n"))
