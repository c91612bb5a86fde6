"""How the fleet is used: time inside operating periods, silences, trips and expected activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.activity import has_vehicle_id
from fleetlake.operators.intervals import holds, interval_buckets, point_buckets
from fleetlake.operators.periods import daily_islands, valid_intervals
from fleetlake.operators.tracks import POSITION_ORDER, consecutive_pairs, pair_distance

HOUR = 3.6e9  # microseconds


def hours(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR


def vehicle_utilization(points: DataFrame, current: DataFrame) -> DataFrame:
    """Per organization, vehicle and UTC date: hours inside and outside the organization's periods.

    A vehicle is observed from its first to its last position of the day.  The time that
    periods cover before any instant is known from running sums over their union, so the
    covered part of a span is the difference of two lookups, however many periods it meets.
    """
    keys = ["organization_id", "data_id", "d"]
    spans = (points.groupBy("organization_id", "data_id", F.to_date("location_at").alias("d"))
             .agg(F.min("location_at").alias("first"), F.max("location_at").alias("last")))
    before = Window.partitionBy("organization_id", "d").orderBy("island_start").rowsBetween(Window.unboundedPreceding, -1)
    length = F.unix_micros("island_end") - F.unix_micros("island_start")
    islands = daily_islands(current).select(
        "organization_id", "d", F.col("island_start").alias("t"), F.struct(
            "island_start", "island_end", F.coalesce(F.sum(length).over(before), F.lit(0)).alias("before")).alias("island"))
    ends = spans.select(*keys, F.explode(F.array("first", "last")).alias("t"))
    latest = F.last("island", ignorenulls=True).over(Window.partitionBy("organization_id", "d").orderBy("t"))
    inside = F.unix_micros(F.least("t", "latest.island_end")) - F.unix_micros("latest.island_start") + F.col("latest.before")
    covered = (ends.unionByName(islands, allowMissingColumns=True).withColumn("latest", latest).filter("data_id IS NOT NULL")
               .groupBy(*keys).agg((F.max(F.coalesce(inside, F.lit(0))) - F.min(F.coalesce(inside, F.lit(0)))).alias("inside")))
    observed = F.unix_micros("last") - F.unix_micros("first")
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    return spans.alias("s").join(covered.alias("c"), same).select(
        *(f"s.{k}" for k in keys), (F.col("inside") / HOUR).alias("inside_hours"), ((observed - F.col("inside")) / HOUR).alias("idle_hours"))


def period_update_gaps(vehicles: DataFrame, current: DataFrame, gap_hours: float = 4.0, checkpoint=lambda df: df) -> DataFrame:
    """Operating periods in which a vehicle fell silent for longer than ``gap_hours``.

    A silence starts with a report inside the period and ends with the vehicle's next
    report, the period or the feed.  Only reports before a long silence are matched with
    periods.  ``checkpoint`` is applied to the reports, which are read several times.
    """
    reports = vehicles.filter((F.col("event") == "update") & F.col("location_at").isNotNull() & has_vehicle_id())
    reports = checkpoint(reports.select("organization_id", "data_id", "location_at").distinct())
    end = F.lit(reports.agg(F.max("location_at")).first()[0]).cast("timestamp")
    # Next times are looked up per vehicle and day; the last of a day is followed by the first of a later day.
    times = reports.select("data_id", "location_at", F.to_date("location_at").alias("day")).distinct()
    later = Window.partitionBy("data_id").orderBy("day")
    days = times.groupBy("data_id", "day").agg(F.min("location_at").alias("first")).select(
        "data_id", "day", F.lead("first").over(later).alias("next_day"))
    following = F.lead("location_at").over(Window.partitionBy("data_id", "day").orderBy("location_at"))
    silent = (times.withColumn("next", following).join(days, ["data_id", "day"])
              .select("data_id", "location_at", F.coalesce("next", "next_day", end).alias("until"))
              .filter(hours(F.col("location_at"), F.col("until")) > gap_hours))
    starts = reports.join(silent, ["data_id", "location_at"]).select("*", F.inline(point_buckets(F.col("location_at"))))
    periods = valid_intervals(current).select("organization_id", F.col("data_id").alias("period_id"), "operation_start", "operating_finish")
    periods = periods.select("*", F.inline(interval_buckets(F.col("operation_start"), F.col("operating_finish"))))
    silence = hours(F.col("location_at"), F.least("until", "operating_finish"))
    return (starts.join(periods, ["organization_id", "unit", "bucket"])
            .filter(holds(F.col("unit"), F.col("location_at"), F.col("operation_start"), F.col("operating_finish")) & (silence > gap_hours))
            .groupBy("organization_id", "period_id", "operation_start", "operating_finish", "data_id").agg(F.max(silence).alias("longest"))
            .groupBy("organization_id", "period_id", "operation_start", "operating_finish")
            .agg(F.count("*").alias("vehicles"), F.max("longest").alias("longest_hours")))


def numbered_track(points: DataFrame) -> DataFrame:
    """Each position with its number in the vehicle's track and the km driven up to it.

    Both are counted within a vehicle's day and raised by what its earlier days add up to.
    """
    day = F.to_date("location_at")
    pairs = consecutive_pairs(points, day)
    first = points.groupBy("data_id").agg(F.min(F.struct(*POSITION_ORDER)).alias("b"))
    steps = pairs.select("data_id", "b.*", pair_distance(pairs).alias("km")).unionByName(
        first.select("data_id", "b.*", F.lit(0.0).alias("km"))).withColumn("day", day)
    inside = Window.partitionBy("data_id", "day").orderBy(*POSITION_ORDER)
    earlier = Window.partitionBy("data_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("data_id", "day").agg(F.count("*").alias("n"), F.sum("km").alias("length")).select(
        "data_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("length").over(earlier), F.lit(0.0)).alias("km_before"))
    return (steps.withColumn("n", F.row_number().over(inside))
            .withColumn("run", F.sum("km").over(inside.rowsBetween(Window.unboundedPreceding, 0))).join(days, ["data_id", "day"])
            .select("data_id", *POSITION_ORDER, (F.col("n") + F.col("n_before")).alias("number"), (F.col("run") + F.col("km_before")).alias("driven")))


def vehicle_trips(points: DataFrame, stops: DataFrame) -> DataFrame:
    """What each vehicle drove between one stop and the next; ``stops`` as in ``dwell_stops``."""
    track = numbered_track(points)
    first = track.select("data_id", F.col("location_at").alias("stop_start"), F.col("location_lat").alias("lat"),
                         F.col("location_lng").alias("lng"), "number", F.col("driven").alias("arrived"))
    placed = stops.join(first, ["data_id", "stop_start", "lat", "lng"]).withColumn("number", F.col("number") + F.col("points") - 1)
    placed = placed.join(track.select("data_id", "number", F.col("driven").alias("left")), ["data_id", "number"])
    following = F.lead(F.struct("stop_start", "lat", "lng", "arrived")).over(Window.partitionBy("data_id").orderBy("number"))
    return placed.withColumn("next", following).filter("next IS NOT NULL").select(
        "data_id", F.col("stop_end").alias("left_at"), F.col("next.stop_start").alias("arrived_at"), F.col("lat").alias("from_lat"),
        F.col("lng").alias("from_lng"), F.col("next.lat").alias("to_lat"), F.col("next.lng").alias("to_lng"),
        F.greatest(F.col("next.arrived") - F.col("left"), F.lit(0.0)).alias("km"))


def hourly_activity(vehicles: DataFrame, before: Column) -> DataFrame:
    """Active vehicles per organization and hour, from update events before an instant."""
    reports = vehicles.filter((F.col("event") == "update") & has_vehicle_id() & (F.col("at") < before))
    return (reports.select("organization_id", F.date_trunc("hour", "at").alias("hour"), "data_id").distinct()
            .groupBy("organization_id", "hour").agg(F.count("*").alias("active")))


def daily_pattern(activity: DataFrame, day: Column, days: int, fade: float) -> DataFrame:
    """Expected activity per organization and hour of ``day``: the mean of the ``days`` before it.

    Each day back counts ``fade`` times as much as the one after it; hours without activity count as 0.
    """
    back = F.datediff(day, F.to_date("hour"))
    weight = F.pow(F.lit(fade), back - 1)
    return (activity.filter(back.between(1, days)).groupBy("organization_id", F.hour("hour").alias("h"))
            .agg((F.sum(weight * F.col("active")) / sum(fade ** i for i in range(days))).alias("forecast")))


def forecast_hourly_activity(vehicles: DataFrame, start: str, days: int = 6, fades: tuple[float, ...] = (1.0, 0.9, 0.8),
                             checkpoint=lambda df: df) -> DataFrame:
    """How many vehicles of each organization will be active in each of the 24 hours from midnight ``start``.

    The forecast is a mean of the same hour on earlier days.  How fast old days fade is
    chosen by a backtest: the value that would have forecast the last day before ``start``
    best.  Later events have no influence.
    """
    begin = F.lit(start).cast("timestamp")
    activity = checkpoint(hourly_activity(vehicles, begin))
    last = F.date_sub(F.to_date(begin), 1)
    actual = activity.filter(F.to_date("hour") == last).select("organization_id", F.hour("hour").alias("h"), "active")
    errors = {}
    for fade in fades:
        expected = daily_pattern(activity, last, days - 1, fade)
        error = F.abs(F.coalesce("forecast", F.lit(0.0)) - F.coalesce("active", F.lit(0)))
        errors[fade] = expected.join(actual, ["organization_id", "h"], "full").agg(F.sum(error)).first()[0] or 0.0
    best = min(fades, key=errors.__getitem__)
    grid = activity.select("organization_id").distinct().withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(23))))
    found = daily_pattern(activity, F.to_date(begin), days, best)
    return grid.join(found, ["organization_id", "h"], "left").select(
        "organization_id", (begin + F.make_dt_interval(hours="h")).alias("hour"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
