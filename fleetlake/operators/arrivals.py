"""How far the events of arriving files lie behind what was there before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.quantiles import exact_quantiles


def late_arrivals(events: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, how many seconds its events are older than the newest event of all earlier files.

    ``events`` has object_key and at, ``files`` every object_key with arrived_at; files
    without a time came first, ties are in the order of their keys.  The newest event so far
    is a running maximum over files, within each day of arrival and over the days.
    """
    newest = events.groupBy("object_key").agg(F.max("at").alias("newest"), F.count("*").alias("events"))
    files = files.join(newest, "object_key", "left").withColumn("day", F.to_date("arrived_at"))
    days = files.groupBy("day").agg(F.max("newest").alias("newest")).select(
        F.col("day").alias("arrival_day"), F.max("newest").over(Window.orderBy(F.asc_nulls_first("day")).rowsBetween(
            Window.unboundedPreceding, -1)).alias("earlier_days"))  # one row per day
    same_day = Window.partitionBy("day").orderBy(F.asc_nulls_first("arrived_at"), "object_key").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("same_day", F.max("newest").over(same_day)).join(days, F.col("day").eqNullSafe(F.col("arrival_day")))
    files = files.select("object_key", "arrived_at", F.greatest("same_day", "earlier_days").alias("newest_before"),
                         F.coalesce("events", F.lit(0)).alias("events"))
    behind = events.join(files.select("object_key", "newest_before").dropna(), "object_key").select(
        "object_key", F.greatest((F.unix_micros("newest_before") - F.unix_micros("at")) / 1e6, F.lit(0.0)).alias("behind"))
    late = behind.groupBy("object_key").agg(F.count_if(F.col("behind") > 0).alias("late"), F.max("behind").alias("max_behind"))
    shares = exact_quantiles(behind, ["object_key"], "behind", (95, 99)).drop("n")
    return files.join(late, "object_key", "left").join(shares, "object_key", "left").select(
        "object_key", "arrived_at", "newest_before", "events", F.coalesce("late", F.lit(0)).alias("late"), "p95", "p99", "max_behind")


def hourly_revisions(events: DataFrame, files: DataFrame, wait_minutes: float = 10.0) -> DataFrame:
    """Active vehicles per organization and hour: as first published, and after all late files.

    ``events`` has object_key, organization_id, data_id and at, ``files`` object_key and
    arrived_at; events of other files were there before all others.  The figure of an hour is
    published ``wait_minutes`` after its end; ``final_at`` is when it last changed.  Only a
    vehicle's first arrival for an hour counts, and it is found before the shuffle.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    first = (events.join(files.select("object_key", "arrived_at"), "object_key", "left")
             .groupBy("organization_id", hour, "data_id")
             .agg(F.min("arrived_at").alias("arrived_at"), F.bool_or(F.col("arrived_at").isNull()).alias("always")))
    arrived = F.when(~F.col("always"), F.col("arrived_at"))
    due = F.timestamp_micros(F.unix_micros("hour") + F.lit(round((60 + wait_minutes) * 60_000_000)))
    return (first.select("organization_id", "hour", arrived.alias("arrived"))
            .groupBy("organization_id", "hour")
            .agg(F.count_if(F.col("arrived").isNull() | (F.col("arrived") <= due)).alias("published"),
                 F.count("*").alias("final"), F.max("arrived").alias("final_at")))
