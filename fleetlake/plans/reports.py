"""Report jobs over a folder of input tables.

Each job takes a session and the folder holding ``feed_lines.parquet`` (and,
where named, the other input tables) and returns a DataFrame; nothing runs
until the caller acts on it.  The vehicle and operating-period tables are
built from the raw lines inside the same plan, so a report over the whole feed
is one Spark job from the raw lines to the answer.  Against registered tables,
call the operators in ``fleetlake.operators`` on ``spark.table(...)`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import activity, arrivals, periods, proximity, quantiles, readings, stops, tracks, usage
from fleetlake.operators.activity import has_vehicle_id
from fleetlake.operators.feed import EXTRA_PAYLOAD_PATHS, both_tables, envelopes, operating_period_table, vehicle_table
from fleetlake.session import checkpointer
from fleetlake.sources.envelopes import quote_numbers
from fleetlake.sources.tables import feed_lines, read_table

#: The week of the feed: fleet sizes are reported for each of these days.
FEED_FIRST_DAY = "2019-06-01"
FEED_LAST_DAY = "2019-06-07"
#: Instant of the default position snapshot.
SNAPSHOT_INSTANT = "2019-06-04 12:00:00"


def _vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_table(feed_lines(spark, folder))


def _periods(spark: SparkSession, folder: str) -> DataFrame:
    return operating_period_table(feed_lines(spark, folder))


def _track_points(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated positions, materialised once in the shared folder.

    The track reports read their points in several branches (windows per
    chunk, one-row-per-chunk summaries); without the cut each branch would
    parse the raw lines again.
    """
    return checkpointer(spark)(tracks.positions(_vehicles(spark, folder)))


def daily_fleet_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date, organization and event: vehicle events, distinct vehicles, events with a latitude."""
    return activity.daily_fleet_activity(_vehicles(spark, folder))


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per hour, table and event across both tables."""
    tagged = both_tables(feed_lines(spark, folder), ["at", "event"])
    return activity.hourly_event_counts(tagged)


def org_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle event counts rolled up from (organization, date, event) to a grand total."""
    return activity.org_activity_rollup(_vehicles(spark, folder))


def active_vehicles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization and day, vehicles that sent a usable position."""
    return activity.active_vehicles_daily(_vehicles(spark, folder))


def top_vehicles_by_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization, the three vehicles that sent the most updates."""
    return activity.top_vehicles_by_updates(_vehicles(spark, folder), 3)


def vehicle_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: registration, deregistration, update count, first and last sighting."""
    return activity.vehicle_lifecycle(_vehicles(spark, folder))


def fleet_size_daily(spark: SparkSession, folder: str, first_day: str = FEED_FIRST_DAY,
                     last_day: str = FEED_LAST_DAY) -> DataFrame:
    """Running fleet size per organization and day of the feed week."""
    return activity.fleet_size_daily(_vehicles(spark, folder), first_day, last_day)


def dedupe_vehicle_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicle rows with the number of re-delivered copies of each."""
    return activity.dedupe_vehicle_events(_vehicles(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by file date versus event date, both tables together."""
    tagged = both_tables(feed_lines(spark, folder), ["at"], keep=("object_key",))
    return activity.late_event_report(tagged)


def partition_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Day-and-minute partitions that mix rows of different months."""
    tagged = both_tables(feed_lines(spark, folder), ["at", "day", "minute"])
    return activity.partition_collision_report(tagged)


def org_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Organization ids differing only in case or surrounding white space."""
    tagged = both_tables(feed_lines(spark, folder), ["organization_id"])
    return activity.org_id_variants(tagged)


def last_known_position(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reported position of every vehicle."""
    return tracks.last_known_position(_vehicles(spark, folder))


def position_asof_snapshot(spark: SparkSession, folder: str, instant: str = SNAPSHOT_INSTANT) -> DataFrame:
    """Where every vehicle was at ``instant``: its last position at or before it."""
    return tracks.position_asof(_vehicles(spark, folder), instant)


def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance each vehicle travelled per day over consecutive positions."""
    return tracks.vehicle_daily_distance(_track_points(spark, folder))


def speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive positions implying more than 200 km/h."""
    return tracks.speed_outliers(_track_points(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting sessions of each vehicle, split at silences over ten minutes."""
    return tracks.reporting_sessions(_track_points(spark, folder))


def dwell_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Where vehicles stood still: runs within 100 m lasting at least ten minutes."""
    return stops.dwell_stops(_track_points(spark, folder), 0.1, 10.0, checkpoint=checkpointer(spark))


def geo_grid_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Position reports per hour on a grid of one-hundredth-degree cells."""
    return tracks.geo_grid_heatmap(tracks.positions(_vehicles(spark, folder), dedupe=False))


def co_location_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles chained within 50 m of each other in the same minute."""
    pts = tracks.positions(_vehicles(spark, folder), dedupe=False)
    return proximity.co_location_groups(pts, 0.05, checkpoint=checkpointer(spark))


def hotspot_clusters(spark: SparkSession, folder: str, cell_degrees: float = 0.005,
                     min_reports: int = 20) -> DataFrame:
    """Hotspots per organization: connected grid cells where position reports concentrate."""
    pts = tracks.positions(_vehicles(spark, folder), dedupe=False, extra=("organization_id",))
    return proximity.hotspot_clusters(pts, cell_degrees, min_reports, checkpoint=checkpointer(spark))


def location_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Per update with both times: organization and at minus location_at in seconds (microsecond precision)."""
    v = _vehicles(spark, folder)
    ups = v.filter((F.col("event") == "update") & F.col("at").isNotNull() & F.col("location_at").isNotNull())
    lag = (F.unix_micros("at") - F.unix_micros("location_at")) / F.lit(1_000_000.0)
    return ups.select("organization_id", lag.alias("lag"))


def location_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 50th, 90th and 99th percentile of the location-fix lag per organization."""
    # The lags are read twice (bucket counts, then the values of the chosen
    # buckets), so they are materialised once instead of parsing the feed twice.
    lags = checkpointer(spark)(location_lags(spark, folder))
    return quantiles.exact_quantiles(lags, ["organization_id"], "lag")


def approx_location_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median and tail of the location-fix lag per organization."""
    return quantiles.approx_quantiles(location_lags(spark, folder), ["organization_id"], "lag")


def approx_distinct_vehicles_daily(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct vehicles per organization and day from HyperLogLog sketches.

    The sketches (``hll_sketch_agg``) have a fixed size per group and can be
    stored and merged across days; small groups are counted exactly by the
    sketch's list mode.
    """
    v = _vehicles(spark, folder).filter(has_vehicle_id())
    g = (v.groupBy("organization_id", activity.event_date().alias("event_date"))
         .agg(F.hll_sketch_agg("data_id", lg_config_k).alias("sketch")))
    return g.select("organization_id", "event_date",
                    F.hll_sketch_estimate("sketch").cast("double").alias("vehicles_est"))


def approx_heavy_grid_cells(spark: SparkSession, folder: str, share: float = 0.0075) -> DataFrame:
    """Grid cells receiving more than ``share`` of all position reports.

    The cell key space is bounded by geography, so per-cell counts are combined
    map-side in one pass and the shuffle carries at most one partial count per
    cell per task; the result is exact, which satisfies any approximate bound.
    """
    pts = tracks.positions(_vehicles(spark, folder), dedupe=False)
    cy = F.floor(F.col("location_lat") * 100.0).cast("bigint")
    cx = F.floor(F.col("location_lng") * 100.0).cast("bigint")
    cells = pts.groupBy(cy.alias("cell_y"), cx.alias("cell_x")).agg(F.count(F.lit(1)).alias("reports"))
    total = cells.agg(F.sum("reports")).scalar()
    return (cells.filter(F.col("reports") > total * F.lit(share))
            .select("cell_y", "cell_x", F.col("reports").cast("double").alias("reports_est")))


def battery_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Battery level of vehicle events as text and as a 32-bit integer."""
    return readings.battery_readings(envelopes(quote_numbers(feed_lines(spark, folder)), extra=EXTRA_PAYLOAD_PATHS))


def charging_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Charging flag of vehicle events as text and as boolean."""
    return readings.charging_flags(envelopes(quote_numbers(feed_lines(spark, folder)), extra=EXTRA_PAYLOAD_PATHS))


def license_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Licence date sent with vehicle events as text and as a date."""
    return readings.license_dates(envelopes(feed_lines(spark, folder), extra=EXTRA_PAYLOAD_PATHS))


def battery_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and day: lowest, highest and mean battery level."""
    r = readings.battery_readings(envelopes(quote_numbers(feed_lines(spark, folder)), extra=EXTRA_PAYLOAD_PATHS))
    return readings.battery_daily_summary(r)


def overlapping_operating_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current periods of one organization that overlap in time."""
    return periods.overlapping_operating_periods(periods.current_operating_periods(_periods(spark, folder)))


def org_period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per organization and day covered by at least one current period."""
    return periods.org_period_coverage(periods.current_operating_periods(_periods(spark, folder)))


def updates_outside_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization and day, vehicle updates inside versus outside its current periods."""
    lines = feed_lines(spark, folder)
    cur = periods.current_operating_periods(operating_period_table(lines))
    return periods.updates_outside_periods(vehicle_table(lines), cur, checkpointer(spark))


def updates_per_operating_period(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle updates inside each operating period of the same organization."""
    lines = feed_lines(spark, folder)
    return periods.updates_per_operating_period(vehicle_table(lines), operating_period_table(lines), checkpointer(spark))


def invalid_operating_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Operating-period rows with no start, no finish, or a finish not after the start."""
    return periods.invalid_operating_periods(_periods(spark, folder))


def vehicle_utilization_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization, vehicle and day: hours inside operating periods and idle hours outside them."""
    lines = feed_lines(spark, folder)
    points = tracks.positions(vehicle_table(lines), dedupe=False, extra=("organization_id",))
    return usage.vehicle_utilization(points, periods.current_operating_periods(operating_period_table(lines)))


def period_update_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Operating periods during which a vehicle of the organization was silent for more than four hours."""
    lines = feed_lines(spark, folder)
    current = periods.current_operating_periods(operating_period_table(lines))
    return usage.period_update_gaps(vehicle_table(lines), current, checkpoint=checkpointer(spark))


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    """What each vehicle drove from one stop to the next."""
    points, keep = _track_points(spark, folder), checkpointer(spark)
    return usage.vehicle_trips(points, stops.dwell_stops(points, 0.1, 10.0, checkpoint=keep))


def forecast_hourly_activity(spark: SparkSession, folder: str, start: str = "2019-06-07 00:00:00") -> DataFrame:
    """Active vehicles expected per organization in each hour of the day from ``start``."""
    return usage.forecast_hourly_activity(_vehicles(spark, folder), start, checkpoint=checkpointer(spark))


def late_arrival_watermark_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each file of the live feed is behind the newest event that came before it."""
    lines = read_table(spark, folder, "live_lines")
    events = both_tables(lines, ["at"], keep=["object_key"]).select("object_key", "at")
    files = lines.select("object_key").distinct().join(read_table(spark, folder, "live_files").select("object_key", "arrived_at"),
                                                       "object_key", "left")
    return arrivals.late_arrivals(checkpointer(spark)(events), files)


def hourly_figure_revisions(spark: SparkSession, folder: str, wait_minutes: float = 10.0) -> DataFrame:
    """Each hour's active vehicles in the live feed as first published, and after all late files."""
    rows = vehicle_table(read_table(spark, folder, "live_lines"), keep=["object_key"])
    updates = rows.filter((F.col("event") == "update") & has_vehicle_id())
    return arrivals.hourly_revisions(updates, read_table(spark, folder, "live_files"), wait_minutes)
