"""Operating periods: current state, overlaps, coverage and updates inside periods.

Times are matched with the periods that hold them through the calendar units both
share (``fleetlake.operators.intervals``), never by comparing all rows of an
organization.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.activity import has_vehicle_id
from fleetlake.operators.intervals import holds, interval_buckets, point_buckets
from fleetlake.operators.spans import count_spans, hour_of


def _version_order() -> Column:
    """A key that is least for the newest version: later at, later finish (nulls lowest), later start,
    smaller organization, smaller event."""
    latest = [F.coalesce(-F.unix_micros(c), F.lit(2 ** 63 - 1)) for c in ("at", "operating_finish", "operation_start")]
    smallest = [part for c in ("organization_id", "event") for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(*[part.alias(f"k{i}") for i, part in enumerate(latest + smallest)])


def merge_current_periods(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert period rows into a current-state table keyed by data_id.

    ``current`` holds (data_id, organization_id, operation_start,
    operating_finish, at, event, versions); ``updates`` holds period table rows.
    The newest version by the total version order wins whatever the arrival
    order, and ``versions`` adds up, so merging in any batches gives the same table.
    Versions are combined before the shuffle, so a period sent very often costs one
    row per task.
    """
    fields = ["organization_id", "operation_start", "operating_finish", "at", "event"]
    rows = updates.filter(has_vehicle_id()).select("data_id", *fields, F.lit(1).cast("bigint").alias("versions"))
    if current is not None:
        rows = rows.unionByName(current.select(*rows.columns))
    newest = F.min_by(F.struct(*fields), _version_order()).alias("newest")
    return (rows.groupBy("data_id").agg(newest, F.sum("versions").alias("versions"))
            .select("data_id", "newest.*", "versions"))


def current_operating_periods(periods: DataFrame) -> DataFrame:
    """Latest version of each operating period, with the number of versions received."""
    return merge_current_periods(None, periods).select(
        "data_id", "organization_id", "operation_start", "operating_finish", "at", "versions")


def valid_intervals(current: DataFrame) -> DataFrame:
    """Current periods with both times present and finish after start."""
    return current.filter(F.col("operation_start").isNotNull() & F.col("operating_finish").isNotNull()
                          & (F.col("operating_finish") > F.col("operation_start")))


def covered_days(start: Column, finish: Column) -> Column:
    """UTC days that the half-open interval [start, finish) touches."""
    last = F.to_date(finish - F.expr("INTERVAL 1 MICROSECOND"))
    return F.sequence(F.to_date(start), last)


def overlapping_operating_periods(current: DataFrame) -> DataFrame:
    """Pairs of current periods of one organization whose windows overlap.

    Two windows overlap when the later start lies in the other window, so each
    start is matched with the periods that hold it and every pair is found once
    (twice for equal starts, of which one is kept).
    """
    iv = valid_intervals(current).select("organization_id", "data_id", "operation_start", "operating_finish")
    later = iv.select("*", F.inline(point_buckets(F.col("operation_start")))).alias("l")
    earlier = iv.select("*", F.inline(interval_buckets(F.col("operation_start"), F.col("operating_finish")))).alias("e")
    start = F.col("l.operation_start")
    same = [F.col(f"l.{c}") == F.col(f"e.{c}") for c in ("organization_id", "unit", "bucket")]
    pairs = later.join(earlier, same).filter(
        holds(F.col("l.unit"), start, F.col("e.operation_start"), F.col("e.operating_finish"))
        & ((start > F.col("e.operation_start")) & (F.col("l.data_id") != F.col("e.data_id"))
           | (start == F.col("e.operation_start")) & (F.col("l.data_id") > F.col("e.data_id"))))
    return pairs.select(F.col("l.organization_id").alias("organization_id"),
                        F.least("l.data_id", "e.data_id").alias("first_id"),
                        F.greatest("l.data_id", "e.data_id").alias("second_id"), start.alias("overlap_start"),
                        F.least("l.operating_finish", "e.operating_finish").alias("overlap_end"))


def covered_stretches(current: DataFrame) -> DataFrame:
    """The union of each organization's periods as stretches that do not overlap: organization_id, since, until.

    Between one start and the next, an organization is covered up to the latest finish so far.
    That finish is carried along each (organization, hour) in time order; what earlier hours
    hand over, and when the next start comes, is told by one summary row per hour.
    """
    starts = (valid_intervals(current).groupBy("organization_id", F.col("operation_start").alias("since"))
              .agg(F.max("operating_finish").alias("finish")).withColumn("hour", F.date_trunc("hour", "since")))
    by_hour = Window.partitionBy("organization_id").orderBy("hour")
    hours = (starts.groupBy("organization_id", "hour").agg(F.max("finish").alias("finish"), F.min("since").alias("since"))
             .select(F.col("organization_id").alias("org"), F.col("hour").alias("h"), F.lead("since").over(by_hour).alias("later"),
                     F.max("finish").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("handed")))
    in_hour = Window.partitionBy("organization_id", "hour").orderBy("since")
    ends = starts.select("*", F.max("finish").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("latest"),
                         F.lead("since").over(in_hour).alias("next"))
    ends = ends.join(hours, F.col("organization_id").eqNullSafe(F.col("org")) & (F.col("hour") == F.col("h")))
    until = F.least(F.greatest("latest", "handed"), F.coalesce("next", "later"))  # both skip nulls
    return ends.select("organization_id", "since", until.alias("until"))


def daily_islands(current: DataFrame) -> DataFrame:
    """The covered stretches cut at midnight (UTC): organization_id, d, island_start, island_end (half-open)."""
    return (covered_stretches(current).select("*", F.explode(covered_days(F.col("since"), F.col("until"))).alias("d"))
            .select("organization_id", "d", F.greatest("since", F.to_timestamp("d")).alias("island_start"),
                    F.least("until", F.to_timestamp(F.date_add("d", 1))).alias("island_end")))


def org_period_coverage(current: DataFrame) -> DataFrame:
    """Hours per organization and day covered by at least one period, and periods touching the day."""
    hours = (daily_islands(current).groupBy("organization_id", "d")
             .agg(F.sum((F.unix_micros("island_end") - F.unix_micros("island_start")) / 3.6e9).alias("covered_hours")))
    iv = valid_intervals(current)
    touching = (iv.select("organization_id",
                          F.explode(covered_days(F.col("operation_start"), F.col("operating_finish"))).alias("d"))
                .groupBy("organization_id", "d").agg(F.count(F.lit(1)).alias("periods")))
    return hours.join(touching, ["organization_id", "d"]).filter(F.col("covered_hours") > 0)


def updates_outside_periods(vehicles: DataFrame, current: DataFrame,
                            checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per organization and UTC date of the location time: updates inside vs outside its periods.

    An update is inside when the latest finish among the periods started by then lies
    after it.  That finish is carried along each (organization, hour) in time order;
    what earlier hours hand over comes from one summary row per hour.
    ``checkpoint`` is applied to the combined times, which are read twice.
    """
    hour = F.date_trunc("hour", "t").alias("hour")
    ups = (vehicles.filter((F.col("event") == "update") & F.col("location_at").isNotNull())
           .groupBy("organization_id", F.col("location_at").alias("t")).agg(F.count(F.lit(1)).alias("n"))
           .select("organization_id", "t", hour, "n", F.lit(None).cast("timestamp").alias("finish")))
    starts = (valid_intervals(current).filter(F.col("organization_id").isNotNull())
              .groupBy("organization_id", F.col("operation_start").alias("t"))
              .agg(F.max("operating_finish").alias("finish"))
              .select("organization_id", "t", hour, F.lit(0).cast("bigint").alias("n"), "finish"))
    times = (checkpoint or (lambda df: df))(ups.unionByName(starts))
    so_far = Window.partitionBy("organization_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    handed = (times.groupBy("organization_id", "hour").agg(F.max("finish").alias("finish"))
              .select("organization_id", "hour", F.max("finish").over(so_far).alias("handed"))
              .filter(F.col("handed").isNotNull()))
    # The frame reaches to equal times, so a period that starts with an update holds it.
    by_then = Window.partitionBy("organization_id", "hour").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    latest = times.withColumn("latest", F.max("finish").over(by_then)).join(handed, ["organization_id", "hour"], "left")
    inside = F.coalesce(F.greatest("latest", "handed") > F.col("t"), F.lit(False))
    return (latest.filter(F.col("n") > 0).groupBy("organization_id", F.to_date("t").alias("event_date"))
            .agg(F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("inside"),
                 F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("outside")))


def silent_spans(reports: DataFrame) -> DataFrame:
    """The spans between a vehicle's reports for an organization: organization_id, since (null before the first), until.

    ``reports`` holds organization_id, data_id and t in microseconds.  Reports are lined up per
    vehicle and hour, and the hours of a vehicle by one row each.
    """
    vehicle = ["organization_id", "data_id"]
    rows = reports.select(*vehicle, "t", hour_of("t").alias("hour"))
    before = F.lag("t").over(Window.partitionBy(*vehicle, "hour").orderBy("t"))
    inside = rows.select("organization_id", before.alias("since"), F.col("t").alias("until")).filter("since IS NOT NULL")
    hours = rows.groupBy(*vehicle, "hour").agg(F.min("t").alias("until"), F.max("t").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy(*vehicle).orderBy("hour"))
    return inside.unionByName(hours.select("organization_id", earlier.alias("since"), "until"))


def updates_per_operating_period(vehicles: DataFrame, periods: DataFrame,
                                 checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per distinct period: updates of the same organization inside [start, finish), and their vehicles.

    Updates are counted as those before the finish less those before the start.  A vehicle
    counts by its first update in the period, the one that ends a silence from before the
    start.  So no period is compared with the updates or vehicles in it.  ``checkpoint`` is
    applied to the updates and the periods, which are read several times.
    """
    cut = checkpoint or (lambda df: df)
    keys = ["organization_id", "data_id", "operation_start", "operating_finish"]
    iv = cut(valid_intervals(periods).select(*keys).distinct())
    ups = cut(vehicles.filter((F.col("event") == "update") & F.col("location_at").isNotNull() & F.col("organization_id").isNotNull())
              .select("organization_id", "data_id", F.unix_micros("location_at").alias("t")))
    spans = (ups.select("organization_id", F.lit("updates").alias("what"), F.lit(None).cast("bigint").alias("since"), F.col("t").alias("until"))
             .unionByName(silent_spans(ups.filter(has_vehicle_id())).withColumn("what", F.lit("vehicles"))))
    start, finish = F.unix_micros("operation_start"), F.unix_micros("operating_finish")
    asked = F.array(*[F.struct(F.lit(what).alias("what"), since.alias("since"), until.alias("until"), F.lit(sign).alias("sign"))
                      for what, since, until, sign in (("updates", finish, finish, 1), ("updates", start, start, -1),
                                                       ("vehicles", start, finish, 1), ("vehicles", start, start, -1))])
    window = ["organization_id", "operation_start", "operating_finish"]
    questions = iv.filter("organization_id IS NOT NULL").select(*window).distinct().select("*", F.inline(asked))
    found = count_spans(spans.withColumn("n", F.lit(1).cast("bigint")), questions, ["organization_id", "what"])
    total = lambda what: F.sum(F.when(F.col("what") == what, F.col("n") * F.col("sign")).otherwise(0)).alias(what)
    counts = found.groupBy(*window).agg(total("updates"), total("vehicles"))
    return iv.join(counts, window, "left").select(*keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("updates", "vehicles")])


def invalid_operating_periods(periods: DataFrame) -> DataFrame:
    """Period rows that cannot describe a rental window, with the reason."""
    s, f = F.col("operation_start"), F.col("operating_finish")
    problem = (F.when(s.isNull(), "missing_start").when(f.isNull(), "missing_finish")
               .when(f <= s, "finish_not_after_start"))
    return (periods.select("organization_id", "data_id", "at", "operation_start", "operating_finish",
                           problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))
