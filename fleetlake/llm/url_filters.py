"""Judging web captures by the URL lists that were in force when they were fetched.

List entries are dated: each says that a pattern is listed, or no longer listed, from a
moment on.  They become validity intervals, and every capture is joined as of its fetch
time.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The lower-case host of an address, without user, port and final dot."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(F.lower(found), r"\.+$", "")


def lookup_keys(url: Column, depth: int) -> Column:
    """The patterns that match an address: its host, each parent domain, and the host with up to ``depth`` path steps."""
    name = host(url)
    labels = F.split(name, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.slice(F.split(F.regexp_extract(url, r"^[^:]*://[^/?#]*/([^?#]*)", 1), "/"), 1, depth)
    paths = F.transform(F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1))),
                        lambda i: F.concat_ws("/", name, F.array_join(F.slice(steps, 1, i), "/")))
    return F.when(name != "", F.array_distinct(F.concat(domains, paths)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each pattern is listed in a category: pattern, category, since and until (excluded; null if still listed).

    ``entries`` has pattern, category, listed and changed_at.  An entry holds until the next
    one for its pattern and category; one that delists without a category ends the
    pattern's listing in all of them.  Of several entries at one time, one that lists wins.
    Hosts are compared in lower case, paths as they are.  Entries with a null pattern,
    time or state are ignored.
    """
    listed_as = F.regexp_replace("pattern", "/+$", "")
    name = F.substring_index(listed_as, "/", 1)
    pattern = F.concat(F.lower(name), F.substr(listed_as, F.length(name) + 1))
    clean = (entries.select(pattern.alias("pattern"), "category", "listed", "changed_at")
             .dropna(subset=["pattern", "listed", "changed_at"]))
    known = F.concat(F.collect_set("category").over(Window.partitionBy("pattern")), F.array(F.lit(None)))
    meant = F.when(F.col("category").isNull() & ~F.col("listed"), known).otherwise(F.array("category"))
    states = (clean.withColumn("meant", meant).withColumn("category", F.explode("meant"))
              .groupBy("pattern", "category", "changed_at").agg(F.max("listed").alias("listed")))
    until = F.lead("changed_at").over(Window.partitionBy("pattern", "category").orderBy("changed_at"))
    return (states.withColumn("until", until).filter("listed")
            .select("pattern", "category", F.col("changed_at").alias("since"), "until"))


def judge_captures(captures: DataFrame, entries: DataFrame, spread: int = 16) -> DataFrame:
    """Add blocked, pattern and category to ``captures`` (url, fetched_at and any other columns).

    A pattern is a domain, which covers its subdomains, or a host with the first steps of a
    path.  A capture is blocked if any pattern that matches it was listed at its fetch time;
    the longest such pattern is reported with its category, the first in code-point order
    among equals.  A null or unreadable address or a null time matches nothing.  ``spread``
    copies of each interval share the captures of a host, so that a host with a third of
    all captures is spread over as many tasks.
    """
    intervals = validity_intervals(entries)
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    salt = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(spread))
    visits = captures.select("url", "fetched_at").dropna().distinct().withColumn("salt", salt)
    keys = visits.withColumn("pattern", F.explode(lookup_keys(F.col("url"), max(depth - 1, 1))))
    copies = intervals.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    active = (keys.join(copies, ["pattern", "salt"])
              .filter((F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))))
    best = F.min(F.struct((-F.length("pattern")).alias("n"), "pattern", F.col("category").isNull().alias("unnamed"),
                          "category")).alias("best")
    found = active.groupBy("url", "fetched_at").agg(best)
    own = [F.col(f"c.`{c}`") for c in captures.columns if c not in ("blocked", "pattern", "category")]
    return (captures.alias("c").join(found.alias("f"), (F.col("c.url") == F.col("f.url")) &
                                     (F.col("c.fetched_at") == F.col("f.fetched_at")), "left")
            .select(*own, F.col("f.best").isNotNull().alias("blocked"), F.col("f.best.pattern").alias("pattern"),
                    F.col("f.best.category").alias("category")))
