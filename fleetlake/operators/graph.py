"""Connected components of an edge list, as repeated Spark joins.

Each vertex starts with itself as label; every round a vertex takes the
smallest label among itself and its neighbours, and then the label of that
label, so labels travel in jumps that double and a long chain needs few rounds.
Rounds stop when no label changes.  Each is two joins and an aggregation over the
edges (map-side combined), and the label table is checkpointed between rounds so
the plan does not grow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Over how many tasks the vertices of one label are spread.
LABEL_COPIES = 32


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst`` of one comparable type (a struct
    works); ``vertices`` has column ``v`` and defaults to the edge endpoints.
    Returns columns ``v`` and ``label``.
    """
    cut = checkpoint or (lambda df: df)
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())
    both = cut(both)
    if vertices is None:
        vertices = both.select(F.col("a").alias("v")).distinct()
    labels = cut(vertices.select("v", F.col("v").alias("label")).distinct())
    while True:
        offered = both.join(labels.withColumnRenamed("v", "a"), "a").select(F.col("b").alias("v"), "label")
        new = (labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label")))
        # A large component is one label with many vertices: only labels that move on are looked up, in several copies.
        further = (new.select("label").distinct().join(new.select(F.col("v").alias("label"), F.col("label").alias("next")), "label")
                   .filter("next <> label").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(LABEL_COPIES - 1)))))
        spread = new.withColumn("copy", F.pmod(F.xxhash64("v"), F.lit(LABEL_COPIES)).cast("int"))
        new = cut(spread.join(further, ["label", "copy"], "left").select("v", F.coalesce("next", "label").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").filter(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            return labels
