"""Activity reports over the vehicle and operating-period tables.

Each function takes table DataFrames and returns a report DataFrame.  They are
plain aggregations: Spark runs a partial (map-side) aggregate before the
shuffle, so a hot organization or vehicle costs one pre-aggregated row per task,
not a hot reducer.  Distinct counts use the two-phase plan Catalyst builds for
``count(DISTINCT ...)`` (dedupe on (group, value), then count), which also
spreads a hot group across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.casts import is_blank_text


def has_vehicle_id(c: Column | str = "data_id") -> Column:
    """A usable vehicle id: not null and not only white space."""
    return ~is_blank_text(F.col(c) if isinstance(c, str) else c)


def event_date(ts: Column | str = "at") -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def daily_fleet_activity(vehicles: DataFrame) -> DataFrame:
    """Per UTC date of ``at``, organization and event: rows, distinct vehicles, rows with a latitude."""
    vid = F.when(has_vehicle_id(), F.col("data_id"))
    return (vehicles
            .groupBy(event_date().alias("event_date"), "organization_id", "event")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(vid).alias("vehicles"),
                 F.count("location_lat").alias("with_lat")))


def hourly_event_counts(tagged: DataFrame) -> DataFrame:
    """Rows per (hour of ``at``, table_name, event) over rows tagged with ``table_name``."""
    return (tagged.groupBy(F.date_trunc("hour", "at").alias("hour"), "table_name", "event")
            .agg(F.count(F.lit(1)).alias("rows")))


def org_activity_rollup(vehicles: DataFrame) -> DataFrame:
    """Row counts rolled up: (org, date, event), (org, date), (org) and a grand total.

    ``level`` is 0 for the finest grouping up to 3 for the grand total.
    """
    out = (vehicles.rollup("organization_id", event_date().alias("event_date"), "event")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.grouping_id().alias("gid")))
    # grouping_id bits: organization_id=4, event_date=2, event=1.
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return out.select("organization_id", "event_date", "event", level.cast("int").alias("level"), "rows")


def active_vehicles_daily(vehicles: DataFrame) -> DataFrame:
    """Per organization and date, vehicles that sent a usable position, and their position rows."""
    usable = vehicles.filter((F.col("event") == "update") & F.col("location_lat").isNotNull()
                             & F.col("location_lng").isNotNull() & has_vehicle_id())
    return (usable.groupBy("organization_id", event_date().alias("event_date"))
            .agg(F.countDistinct("data_id").alias("active"), F.count(F.lit(1)).alias("positions")))


def top_vehicles_by_updates(vehicles: DataFrame, k: int = 3) -> DataFrame:
    """Per organization, the ``k`` vehicles with the most updates (ties by id)."""
    counts = (vehicles.filter((F.col("event") == "update") & has_vehicle_id())
              .groupBy("organization_id", "data_id").agg(F.count(F.lit(1)).alias("updates")))
    # The window sorts one row per (organization, vehicle), already aggregated.
    w = Window.partitionBy("organization_id").orderBy(F.col("updates").desc(), F.col("data_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("organization_id", F.col("rank").cast("int").alias("rank"), "data_id", "updates"))


def vehicle_lifecycle(vehicles: DataFrame) -> DataFrame:
    """Per vehicle: first register, last deregister, update count, first/last sighting, organizations."""
    v = vehicles.filter(has_vehicle_id())
    return v.groupBy("data_id").agg(
        F.min(F.when(F.col("event") == "register", F.col("at"))).alias("first_register"),
        F.max(F.when(F.col("event") == "deregister", F.col("at"))).alias("last_deregister"),
        F.count(F.when(F.col("event") == "update", F.lit(1))).alias("updates"),
        F.min("at").alias("first_seen"),
        F.max("at").alias("last_seen"),
        F.countDistinct("organization_id").alias("orgs"))


def fleet_size_daily(vehicles: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Running fleet size per organization and day from ``first_day`` to ``last_day``.

    registered(d): distinct vehicles with a register event before d+1 00:00 UTC,
    deregistered likewise; fleet = registered - deregistered.  A vehicle counts
    from the day of its first such event (clipped to ``first_day``), so the
    report is a running sum over those first-event days: one aggregated row per
    (organization, vehicle), then a calendar of a few rows per organization.
    """
    ev = (vehicles.filter(has_vehicle_id() & F.col("event").isin("register", "deregister"))
          .groupBy("organization_id", "data_id")
          .agg(F.min(F.when(F.col("event") == "register", F.col("at"))).alias("first_reg"),
               F.min(F.when(F.col("event") == "deregister", F.col("at"))).alias("first_dereg")))
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))

    def clipped(c: str) -> Column:
        # greatest() skips nulls, so a missing event must stay null explicitly.
        return F.when(F.col(c).isNotNull(), F.greatest(F.to_date(c), lo))

    firsts = (ev.select("organization_id", clipped("first_reg").alias("d"), F.lit(1).alias("r"), F.lit(0).alias("x"))
              .unionByName(ev.select("organization_id", clipped("first_dereg").alias("d"),
                                     F.lit(0).alias("r"), F.lit(1).alias("x")))
              .filter(F.col("d").isNotNull() & (F.col("d") <= hi))
              .groupBy("organization_id", "d").agg(F.sum("r").alias("r"), F.sum("x").alias("x")))
    calendar = (ev.select("organization_id").distinct()
                .select("organization_id", F.explode(F.sequence(lo, hi)).alias("d")))
    daily = calendar.join(firsts, ["organization_id", "d"], "left").na.fill(0, ["r", "x"])
    w = Window.partitionBy("organization_id").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    reg = F.sum("r").over(w).cast("bigint")
    dereg = F.sum("x").over(w).cast("bigint")
    return (daily.select("organization_id", "d", reg.alias("registered"), dereg.alias("deregistered"))
            .withColumn("fleet", F.col("registered") - F.col("deregistered")))


def dedupe_vehicle_events(vehicles: DataFrame) -> DataFrame:
    """Distinct vehicle rows (a null equal to a null), each with its number of copies."""
    cols = vehicles.columns
    return vehicles.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def late_event_report(tagged: DataFrame) -> DataFrame:
    """Rows by the date in the file key versus the UTC date of ``at``, with the days between."""
    file_date = F.to_date(F.substring("object_key", 1, 10))
    g = (tagged.groupBy(file_date.alias("file_date"), event_date().alias("event_date"))
         .agg(F.count(F.lit(1)).alias("rows")))
    return g.select("file_date", "event_date",
                    F.datediff("file_date", "event_date").cast("int").alias("days_late"), "rows")


def partition_collision_report(tagged: DataFrame) -> DataFrame:
    """(table, day, minute) partitions whose rows span more than one calendar month."""
    g = tagged.groupBy("table_name", "day", "minute").agg(
        F.countDistinct(F.date_trunc("month", "at")).alias("months"),
        F.count(F.lit(1)).alias("rows"),
        F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    return g.filter(F.col("months") > 1)


def org_id_variants(tagged: DataFrame) -> DataFrame:
    """Organization ids that differ only in case or surrounding white space.

    One row per (normalized, variant) where the normalized id has two or more
    distinct raw variants; ``rows`` counts the variant's rows.
    """
    norm = F.lower(F.regexp_replace("organization_id", r"^\s+|\s+$", ""))
    per_variant = (tagged.groupBy(norm.alias("normalized"), F.col("organization_id").alias("variant"))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .filter(F.col("normalized") != ""))
    w = Window.partitionBy("normalized")
    return (per_variant.withColumn("n", F.count(F.lit(1)).over(w)).filter(F.col("n") >= 2)
            .select("normalized", "variant", "rows"))


def _joined_runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Merge neighbouring rows (by ``at``, then organization) of one organization within each group of ``keys``."""
    w = Window.partitionBy(*keys).orderBy("at", "organization_id")
    opens = F.when(F.lag("organization_id").over(w).eqNullSafe(F.col("organization_id")), 0).otherwise(1)
    runs = rows.withColumn("opens", opens).withColumn("run", F.sum("opens").over(w))
    return (runs.groupBy(*keys, "organization_id", "run")
            .agg(F.min("at").alias("at"), F.max("last_at").alias("last_at"), F.sum("rows").alias("rows")).drop("run"))


def organization_runs(vehicles: DataFrame, *keys: str) -> DataFrame:
    """Maximal runs of rows with one organization, by ``at`` then organization, per vehicle (and further ``keys``).

    Columns: the keys, data_id, organization_id, at and last_at (its first and last row) and
    rows.  Runs are found per vehicle and day and then joined up over the days, so a busy
    vehicle spreads over many tasks and its whole history is only sorted as one row per daily run.
    """
    # Dealt by vehicle and day, the rows are shuffled once for both counting and finding runs.
    points = (vehicles.filter(has_vehicle_id()).select(*keys, "data_id", "at", "organization_id", event_date().alias("day"))
              .repartition(*keys, "data_id", "day").groupBy(*keys, "data_id", "day", "at", "organization_id")
              .agg(F.count(F.lit(1)).alias("rows")).withColumn("last_at", F.col("at")))
    return _joined_runs(_joined_runs(points, *keys, "data_id", "day"), *keys, "data_id")


def merge_organization_runs(runs: DataFrame, added: DataFrame, vehicles: DataFrame,
                            checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The runs of all rows, from the ``runs`` of earlier rows and the ``added`` rows, in whatever order these came.

    Runs that follow each other are joined or kept.  Only where added rows fall between the
    first and the last row of another organization's run are that vehicle's rows of that time
    read again from ``vehicles``, which holds all rows, because the run may have to be split.
    """
    cut = checkpoint or (lambda df: df)
    new = cut(organization_runs(added))
    both = runs.join(new.select("data_id").distinct(), "data_id", "left_semi").unionByName(new)
    w = Window.partitionBy("data_id").orderBy("at", "organization_id")
    earlier_end = F.max(F.struct("last_at", "organization_id")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.struct(F.col("at").alias("last_at"), "organization_id") > earlier_end, F.lit(True))
    stretches = cut(both.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(w))
                    .groupBy("data_id", "stretch")
                    .agg(F.min("organization_id").alias("organization_id"), F.max("organization_id").alias("other"),
                         F.min("at").alias("at"), F.max("last_at").alias("last_at"), F.sum("rows").alias("rows"),
                         F.min(F.struct("at", "organization_id")).alias("since"),
                         F.max(F.struct(F.col("last_at").alias("at"), "organization_id")).alias("until")))
    columns = ["data_id", "organization_id", "at", "last_at", "rows"]
    mixed = stretches.filter("organization_id <> other").select("data_id", "stretch", "since", "until")
    found = stretches.filter("organization_id = other").select(columns)
    span = mixed.agg(F.min("since.at"), F.max("until.at")).first()
    if span[0] is not None:
        again = vehicles.filter(F.col("at").between(*span)).join(mixed, "data_id").filter(
            F.struct("at", "organization_id").between(F.col("since"), F.col("until")))  # a neighbour can share the time
        found = found.unionByName(organization_runs(again, "stretch").select(columns))
    untouched = runs.join(new.select("data_id").distinct(), "data_id", "left_anti")
    return _joined_runs(found, "data_id").select(columns).unionByName(untouched.select(columns))


def organization_versions(runs: DataFrame) -> DataFrame:
    """Runs as dated versions: valid from a run's first row until the first row of the next."""
    w = Window.partitionBy("data_id").orderBy("at", "organization_id")
    return runs.select("data_id", "organization_id", F.col("at").alias("valid_from"),
                       F.lead("at").over(w).alias("valid_to"), "rows", F.col("last_at").alias("last_seen"))


def vehicle_org_history(vehicles: DataFrame) -> DataFrame:
    """Dated history of each vehicle's organization (a type-2 dimension), one row per version."""
    return organization_versions(organization_runs(vehicles)).drop("last_seen")
