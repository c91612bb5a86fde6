"""Table jobs: build, write, register, read back, evolve, compact and rebuild model tables.

Every job writes into a fresh zone under the shared folder unless a zone is
passed in, and returns DataFrames read back from the registered tables, so what
a job returns is what a SQL user of the catalog sees.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.models import (DISCRIMINATOR, OPERATING_PERIOD_MODEL, SHIPPED_MODELS, VEHICLE_MODEL, ColumnSpec, TableModel,
                              models_from_table, models_to_table, read_schema, require_valid, union_paths)
from fleetlake.operators.transform import build_table, passthrough
from fleetlake.plans.zone import Zone, load_pending, table_stats, write_pairs, written_stats
from fleetlake.session import configure
from fleetlake.sinks.catalog import DEFAULT_DATABASE, register_table, table_columns
from fleetlake.sinks.datasets import FORMATS, read_dataset, write_partitioned
from fleetlake.sources.envelopes import explode_envelopes, quote_numbers
from fleetlake.sources.tables import feed_lines, json_lines, read_table, table_models_df

#: Default day read by ``one_day_events``.
DEFAULT_DAY = "2019-06-03"

#: All fields of the feed, in the order in which a passthrough model keeps them.
PASSTHROUGH_PATHS = ("on", "event", "at", "organization_id", "data.id", "data.location.lat", "data.location.lng",
                     "data.location.at", "data.battery", "data.charging", "data.licensed_on", "data.start", "data.finish",
                     "meta.fw", "meta.gw", "extra", "note")

#: The depot model added by ``add_entity_model``.
DEPOT_MODEL = TableModel("depot", (
    ColumnSpec(1, "at", "at", "TimeStampType", "drop"),
    ColumnSpec(2, "event", "event", "StringType", "drop"),
    ColumnSpec(3, "data.id", "data_id", "StringType", "replace", " "),
    ColumnSpec(4, "on", "on", "StringType", "drop"),
    ColumnSpec(5, "organization_id", "organization_id", "StringType", "drop"),
), "at")

#: The column the vehicle model gains in ``evolve_model_columns``.
BATTERY_COLUMN = ColumnSpec(9, "data.battery", "battery", "IntegerType")


def build_tables(zone: Zone, lines: DataFrame, models: Sequence[TableModel],
                 discriminator: str = DISCRIMINATOR) -> dict:
    """Parse ``lines`` once, append each model's rows to its table in one commit and register every table.

    Returns ``{model name: (model, rows written)}``.
    """
    snapshot = zone.snapshot()
    name, written = snapshot.next_name(), {}
    with routed_envelopes(lines, models, discriminator) as env:
        for m in models:
            state = snapshot.table(m.table_name)
            zone.write(m, build_table(env, m, discriminator=discriminator), name, state)
            written[m.name] = (m, zone.part(m, name, state).count())
            state.parts[name] = []
    zone.commit(snapshot, models)
    return written


@contextmanager
def routed_envelopes(lines: DataFrame, models: Sequence[TableModel], discriminator: str = DISCRIMINATOR):
    """The envelopes of any of the models, parsed once however many tables are built from them."""
    schema = read_schema(union_paths(models, [discriminator]))
    env = explode_envelopes(lines, schema, keep=()).filter(F.col(discriminator).isin(*[m.name for m in models]))
    if len(models) > 1:
        env = env.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield env
    finally:
        env.unpersist()


def transform_raw_zone(spark: SparkSession, folder: str, zone: Zone | None = None) -> DataFrame:
    """The transform job: validate the models, read the raw zone once, write and register every table.

    Returns one row per model: table_name, rows written, distinct partitions.
    """
    models_df = table_models_df(spark, folder)
    require_valid(models_df)
    models = models_from_table(models_df)
    zone = zone or Zone.fresh(spark)
    return written_stats(zone, build_tables(zone, feed_lines(spark, folder), models))


def transform_json_folder(spark: SparkSession, input_folder: str, models: Sequence[TableModel], output_folder: str,
                          discriminator: str = DISCRIMINATOR, fmt: str = "parquet",
                          database: str = DEFAULT_DATABASE) -> DataFrame:
    """The transform job over a folder of JSON files, subfolders included.

    Each line's envelopes go to the model whose name equals their ``discriminator``
    field.  Every model's table is written to ``<output_folder>/<model>_table`` in
    ``fmt``, partitioned by day and minute, and registered in ``database``.  Returns
    the rows read back from all tables, with ``table_name``, the model's name; a column
    that a model lacks is null.
    """
    require_valid(models_to_table(configure(spark), models))
    parts = []
    with routed_envelopes(json_lines(spark, input_folder), models, discriminator) as env:
        for m in models:
            path = f"{output_folder.rstrip('/')}/{m.table_name}"
            write_partitioned(build_table(env, m, discriminator=discriminator), path, fmt)
            register_table(spark, m.table_name, path, m.output_schema(), fmt, database=database)
            parts.append(read_dataset(spark, path, m.output_schema(), fmt).select(F.lit(m.name).alias("table_name"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _single_table(spark: SparkSession, folder: str, model: TableModel) -> DataFrame:
    zone = Zone.fresh(spark)
    build_tables(zone, feed_lines(spark, folder), [model])
    return zone.table(model)


def vehicle_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and register the vehicle table; return it as the catalog serves it."""
    return _single_table(spark, folder, VEHICLE_MODEL)


def operating_period_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and register the operating-period table; return it as the catalog serves it."""
    return _single_table(spark, folder, OPERATING_PERIOD_MODEL)


def day_filter(day: str):
    """Rows of calendar day ``day`` (UTC): the partition key and the exact time range."""
    d = F.to_date(F.lit(day))
    start = F.to_timestamp(d)
    end = F.to_timestamp(F.date_add(d, 1))
    return (F.col("day") == F.dayofmonth(d)) & (F.col("at") >= start) & (F.col("at") < end)


def one_day_events(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All vehicle events of one UTC day, reading only that day-of-month's partitions."""
    return vehicle_table(spark, folder).filter(day_filter(day))


def refresh_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions of both tables as the catalog sees them after a load, with row counts."""
    zone = Zone.fresh(spark)
    build_tables(zone, feed_lines(spark, folder), SHIPPED_MODELS)
    parts = [zone.table(m).groupBy("day", "minute").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(m.table_name).alias("table_name"), "day", "minute", "rows") for m in SHIPPED_MODELS]
    return parts[0].unionByName(parts[1])


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register every model's dataset with its declared schema; list the registered columns."""
    models_df = table_models_df(spark, folder)
    require_valid(models_df)
    zone, models = Zone.fresh(spark), models_from_table(models_df)
    zone.register(models)
    snapshot, out = zone.snapshot(), None
    for m in models:
        cols = table_columns(spark, zone.dataset(m, snapshot.table(m.table_name)), zone.database).select(
            F.lit(m.name).alias("table_name"), "column_name", "data_type", "is_partition", "ordinal")
        cols = cols.filter(F.col("column_name").isin(*m.output_schema().names))
        out = cols if out is None else out.unionByName(cols)
    return out.drop("ordinal")


def export_table_formats(spark: SparkSession, folder: str, fmt: str = "json") -> DataFrame:
    """Write the vehicle table in ``fmt`` (parquet, orc, json or csv) and read it back unchanged."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    zone = Zone.fresh(spark, fmt=fmt)
    build_tables(zone, feed_lines(spark, folder), [VEHICLE_MODEL])
    return zone.table(VEHICLE_MODEL)


def passthrough_model(spark: SparkSession, folder: str) -> DataFrame:
    """A vehicle model with no casts and no null policies: routed envelopes kept whole, plus day and minute.

    Every leaf is the text that the line has, digits included.
    """
    model = TableModel("vehicle", (), "at")
    env = explode_envelopes(quote_numbers(feed_lines(spark, folder)), read_schema(PASSTHROUGH_PATHS))
    routed = env.filter(F.col("on") == model.name).drop("object_key", "line_no", "element")
    return passthrough(routed, model)


def add_entity_model(spark: SparkSession, folder: str, model: TableModel = DEPOT_MODEL) -> DataFrame:
    """Add a model by configuration: its table is backfilled from every raw-zone file and registered.

    The existing tables are not touched.
    """
    models_df = table_models_df(spark, folder)
    require_valid(models_df.unionByName(models_to_table(spark, [model]).select(*models_df.columns)))
    return _single_table(spark, folder, model)


def evolve_model_columns(spark: SparkSession, folder: str, column: ColumnSpec = BATTERY_COLUMN) -> DataFrame:
    """Add a column to the vehicle model between loads.

    Files the load log records for the vehicle table are loaded with the old
    model and the remaining files with the new one, which adds the column to the
    catalog table (checked first: changing the type of an existing column is refused).  Old data files are not rewritten; their rows
    read null in the new column.
    """
    zone = Zone.fresh(spark)
    lines = feed_lines(spark, folder)
    log = read_table(spark, folder, "load_log")
    old = VEHICLE_MODEL
    new = old.with_column(column)
    check_compatible(old, new)
    loaded = log.filter(F.col("table_name") == old.name).select("object_key").distinct()
    before = lines.join(loaded, "object_key", "left_semi")
    after = lines.join(loaded, "object_key", "left_anti")
    build_tables(zone, before, [old])
    build_tables(zone, after, [new])
    return zone.table(new).select(*new.column_names, "day", "minute")


def check_compatible(old: TableModel, new: TableModel) -> None:
    """Refuse a model change that alters the type of an existing column."""
    before = {c.column_name: c.data_type for c in old.columns}
    bad = [c.column_name for c in new.columns if c.column_name in before and before[c.column_name] != c.data_type]
    if bad:
        raise ValueError(f"type change refused for columns: {', '.join(bad)}")


def every_file_for(lines: DataFrame, models: Sequence[TableModel]) -> DataFrame:
    """(object_key, table_name) for every file of ``lines`` and every model."""
    names = F.array(*[F.lit(m.name) for m in models])
    return lines.select("object_key").distinct().select("object_key", F.explode(names).alias("table_name"))


def compact_partitions(spark: SparkSession, folder: str, zone: Zone | None = None) -> DataFrame:
    """Rewrite each table's partitions into few files, in one commit for all tables.

    Readers see the old files or the new ones; rows of other months sharing a partition
    are carried over like any other row.  Without ``zone``, the tables are first loaded day
    by day into a new one, as daily loads leave them.  Returns rows and files per partition.
    """
    models = list(SHIPPED_MODELS)
    if zone is None:
        zone, lines = Zone.fresh(spark), feed_lines(spark, folder)
        days = [r[0] for r in lines.select(F.substring("object_key", 1, 10)).distinct().collect()]
        for day in sorted(days):
            of_day = lines.filter(F.substring("object_key", 1, 10) == day)
            load_pending(zone, of_day, models, every_file_for(of_day, models))
    compact(zone, models)
    snapshot, out = zone.snapshot(), None
    for m in models:
        rows = spark.sql(zone.query(m, snapshot, "day, minute, _metadata.file_path AS file"))
        stats = (rows.groupBy("day", "minute").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files"))
                 .select(F.lit(m.table_name).alias("table_name"), "day", "minute", "rows", "files"))
        out = stats if out is None else out.unionByName(stats)
    return out


def compact(zone: Zone, models: Sequence[TableModel]) -> None:
    """Replace all parts of the tables by one each, which leaves out withdrawn and replaced rows."""
    snapshot = zone.snapshot()
    name, parts = snapshot.next_name(), {}
    for m in models:
        zone.write(m, zone.rows(m, snapshot), name, snapshot.table(m.table_name))
        parts[m.table_name] = {name: []}
    for table, part in parts.items():
        snapshot.table(table).parts = part
    if set(snapshot.tables) == set(parts):
        snapshot.withdrawn = None  # nothing older than this commit is left to withdraw from
    zone.commit(snapshot, models)


def rebuild_tables(spark: SparkSession, folder: str, zone: Zone | None = None) -> DataFrame:
    """Rebuild every table from the whole raw zone and swap the new contents in at once.

    One commit replaces the contents of all tables and records every file as loaded.
    """
    models_df = table_models_df(spark, folder)
    require_valid(models_df)
    models = models_from_table(models_df)
    zone = zone or Zone.fresh(spark)
    lines = feed_lines(spark, folder)
    snapshot = zone.snapshot()
    for m in models:
        snapshot.table(m.table_name).parts = {}
    write_pairs(zone, lines, models, every_file_for(lines, models), snapshot.next_name(), snapshot)
    zone.commit(snapshot, models)
    return table_stats(zone, models)


def sql_over_tables(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """Register both tables and run SQL over them (by default, activity per organization)."""
    zone = Zone.fresh(spark)
    build_tables(zone, feed_lines(spark, folder), SHIPPED_MODELS)
    text = sql or ORGANIZATION_ACTIVITY_SQL.format(db=zone.database)
    return spark.sql(text)


#: Per organization: vehicle events, distinct vehicles, updates with a position,
#: operating periods and their total hours, over the registered tables.
ORGANIZATION_ACTIVITY_SQL = """
WITH v AS (
  SELECT organization_id, count(*) AS vehicle_events,
         count(DISTINCT CASE WHEN trim(data_id) <> '' THEN data_id END) AS vehicles,
         count_if(event = 'update' AND location_lat IS NOT NULL) AS positions
  FROM {db}.vehicle_table GROUP BY organization_id
), p AS (
  SELECT organization_id, count(*) AS period_events,
         sum(CASE WHEN operating_finish > operation_start
                  THEN (unix_micros(operating_finish) - unix_micros(operation_start)) / 3.6e9 END) AS period_hours
  FROM {db}.operating_period_table GROUP BY organization_id
)
SELECT coalesce(v.organization_id, p.organization_id) AS organization_id,
       coalesce(vehicle_events, 0) AS vehicle_events, coalesce(vehicles, 0) AS vehicles,
       coalesce(positions, 0) AS positions, coalesce(period_events, 0) AS period_events,
       coalesce(period_hours, 0.0) AS period_hours
FROM v FULL OUTER JOIN p ON v.organization_id = p.organization_id
"""

