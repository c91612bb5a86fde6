"""Exact and approximate quantiles per group.

Exact quantiles use a two-level selection instead of sorting each group in
one task.  Level one counts values per (group, whole-unit bucket), a small
table whose running counts locate the bucket holding each wanted rank.  Level
two looks only at the values of those buckets, counted per distinct value, and
picks the value at the remaining rank.  Every window runs over distinct
buckets or distinct values, never over all rows of a group, so one busy group
is combined map-side like any other aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Per group: ``n`` and ``p<q>`` = the smallest value v with at least q% of values <= v.

    The rank of ``p<q>`` is ceil(q·n/100), computed in integers.
    """
    groups = list(groups)
    bucket = F.floor(F.col(value)).cast("bigint")
    counts = df.groupBy(*groups, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("c"))
    w_run = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*groups)
    cum = counts.select("*", F.sum("c").over(w_run).alias("upto"), F.sum("c").over(w_all).alias("n"))
    wanted = cum.select("*", F.explode(F.array(*[F.lit(int(q)) for q in percents])).alias("q"))
    rank = ((F.col("q") * F.col("n") + 99) / 100).cast("bigint")
    located = (wanted.withColumn("rank", rank)
               .filter((F.col("upto") - F.col("c") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
               .select(*groups, "q", "bucket", "n", (F.col("rank") - (F.col("upto") - F.col("c"))).alias("r")))
    values = df.select(*groups, F.col(value).alias("v"), bucket.alias("bucket"))
    per_value = (values.join(located, [*groups, "bucket"])
                 .groupBy(*groups, "q", "n", "r", "v").agg(F.count(F.lit(1)).alias("c")))
    w2 = Window.partitionBy(*groups, "q").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (per_value.withColumn("upto", F.sum("c").over(w2))
              .filter((F.col("upto") - F.col("c") < F.col("r")) & (F.col("r") <= F.col("upto")))
              .select(*groups, "n", "q", "v"))
    out = picked.groupBy(*groups, "n").pivot("q", [int(q) for q in percents]).agg(F.first("v"))
    return out.select(*groups, "n", *[F.col(str(int(q))).alias(f"p{int(q)}") for q in percents])


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                     percents: Sequence[int] = (50, 90, 99), accuracy: int = 10000) -> DataFrame:
    """Per group: exact ``n`` and sketch-based quantiles with rank error about n/``accuracy``.

    Each value returned occurs in the data.  The sketch per group has a fixed
    size, so a busy group costs no more memory than a small one.
    """
    fr = [q / 100.0 for q in percents]
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx(value, fr, accuracy).alias("qs"))
    return agg.select(*groups, "n", *[F.col("qs")[i].alias(f"p{int(q)}") for i, q in enumerate(percents)])
