"""Mixing sources to target shares by weighted fair queueing.

Each source has a target number of words.  Its documents stand in a shuffled queue;
a document's virtual finish time is the number of words of its source up to and
including it, divided by the source's target.  Taking documents in the order of
these times serves all sources in proportion to their targets, and the order is cut
where the total budget is spent.  A source whose target exceeds its size queues its
documents again after the first pass.

Everything is a DataFrame expression.  Running sums over a source of any size are made
of two steps: sums per range of the shuffled order, then a running sum inside each
range, so no source is ever sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialise


def count_words(text: str) -> Column:
    """Runs of characters other than the space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources (source, weight, source_size): ``share`` of all sizes, dealt by weight.

    No target exceeds ``most`` times its source's size; what lies above is dealt again
    among the other sources by weight, until none is above.  At most ``most`` of all
    sizes is dealt.  Each repetition is one aggregate over the sources.
    """
    cap = F.lit(float(most)) * F.col("source_size")
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * min(share, most)
    level, full = 0.0, -1
    while True:
        capped = cap <= F.lit(level) * F.col("weight")
        now = sizes.agg(F.count(F.when(capped, 1)), F.sum(F.when(capped, cap)),
                        F.sum(F.when(~capped, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            return sizes.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")) if now[2] else cap)
        full, level = now[0], (total - (now[1] or 0.0)) / now[2]


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 1,
                range_rows: int = 20_000) -> DataFrame:
    """How often each document is taken into a mix in which every source has its target share.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` has one row per source
    (source, weight), the null source included.  Returns one row per row of ``docs``:
    doc_id, source, size (words; 0 for null), source_size, target, copies (how often the
    mix takes the document) and finish (its first virtual finish time, the mix's order;
    null in a source without words).  Equal rows queue separately.  The order depends on
    ``seed`` and doc_id alone, so reruns agree.
    """
    docs = materialise(docs.select("doc_id", "source", count_words("text").alias("size"),
                                   F.xxhash64(F.lit(seed), "doc_id").alias("turn")), "sizes")
    ranges = docs.count() // range_rows + 1
    width = 2**64 // ranges + 1
    docs = docs.withColumn("range", F.floor((F.col("turn") / 2 + 2.0**62) / (width / 2)))
    totals = materialise(docs.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "ranges")
    sizes = (totals.groupBy("source").agg(F.sum("range_size").alias("source_size")).alias("s")
             .join(weights.alias("w"), F.expr("s.source <=> w.source")).select("s.*", "w.weight"))
    targets = materialise(share_out(materialise(sizes, "sources"), share, most), "targets")
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    totals = (totals.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
              .select("r.source", "r.range", "r.before", "t.source_size", "t.target"))
    order = Window.partitionBy("source", "range").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = (docs.withColumn("inside", F.sum("size").over(order)).alias("d")
              .join(totals.alias("r"), F.expr("d.source <=> r.source AND d.range = r.range"))
              .select("d.doc_id", "d.source", "d.size", "d.turn", "r.source_size", "r.target",
                      (F.col("before") + F.col("inside")).alias("upto")))
    queued = materialise(queued, "queue")

    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.try_divide("target", "source_size")).cast("int"), F.lit(1)) - 1)
    finish = lambda number: F.try_divide(F.col("upto") + number * F.col("source_size"), F.col("target"))
    place = lambda number: F.struct(finish(number).alias("finish"), F.col("turn").alias("turn"),
                                    F.col("doc_id").alias("doc_id"), number.alias("number"))
    items = queued.filter("size > 0").select("size", F.explode(F.transform(passes, place)).alias("place"))
    cut = last_place(items, targets.agg(F.sum("target")).first()[0] or 0.0, ranges)
    taken = F.lit(0) if cut is None else F.size(F.filter(F.transform(passes, place), lambda p: p <= cut))
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("target") > 0, taken).otherwise(0).alias("copies"), finish(F.lit(0)).alias("finish"))


def last_place(items: DataFrame, budget: float, ranges: int) -> Column | None:
    """The place of the last item that fits the budget when items are taken in the order of their places.

    Items are sorted by ranges of virtual time: sums per range show in which one the
    budget ends, and only that one is looked at item by item.
    """
    slot = F.floor(F.col("place.finish") * ranges * 2)
    sums = items.groupBy(slot.alias("slot")).agg(F.sum("size").alias("size"))
    upto = sums.withColumn("upto", F.sum("size").over(Window.orderBy("slot")))
    # A rounding error of the targets must not leave out the last document.
    budget = math.ceil(budget)
    edge = upto.filter(F.col("upto") > budget).orderBy("slot").first()
    if edge is None:
        end = items.agg(F.max("place")).first()[0]
    else:
        inside = items.filter(slot == edge.slot).withColumn("upto", F.sum("size").over(
            Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)))
        end = inside.filter(F.col("upto") + (edge.upto - edge.size) <= budget).agg(F.max("place")).first()[0]
        if end is None:
            end = items.filter(slot < edge.slot).agg(F.max("place")).first()[0]
    if end is None:
        return None
    return F.struct(F.lit(end.finish).alias("finish"), F.lit(end.turn).cast("long").alias("turn"),
                    F.lit(end.doc_id).alias("doc_id"), F.lit(end.number).alias("number"))
