"""Streaming jobs over a stream of raw-zone lines.

Every job runs with ``trigger(availableNow=True)``: it processes all files
available now, in as many micro-batches as the source's limits make, and
stops; rerun it (on a schedule) to pick up later files.  Each job has its own
checkpoint, so after a stop it resumes where its last committed batch ended.

Results that change as data arrives (counts per window, the latest position)
are kept as one small result per micro-batch, which readers combine.  Results of
neighbouring batches are combined now and then, so their number stays low.  A batch
replayed after a failure finds its result already written and skips it, so nothing is
counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.models import SHIPPED_MODELS, TableModel, read_schema, union_paths
from fleetlake.operators.activity import has_vehicle_id
from fleetlake.operators.tracks import latest_position
from fleetlake.operators.transform import build_table
from fleetlake.plans.zone import Zone
from fleetlake.sinks import files
from fleetlake.sinks.catalog import register_table
from fleetlake.sources.envelopes import explode_envelopes, may_hold


def _model_rows(lines: DataFrame, model: TableModel) -> DataFrame:
    lines = lines.filter(may_hold(F.col("body"), model.name))  # each stream parses the lines of its own table only
    env = explode_envelopes(lines, read_schema(union_paths([model])), keep=("object_key",))
    return build_table(env, model)


def run_available(queries) -> None:
    """Wait until every query has processed what was available, then surface any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


# --- exactly-once table loads ------------------------------------------------


def stream_load_tables(lines: DataFrame, zone: Zone, checkpoint_root: str,
                       models: Sequence[TableModel] = SHIPPED_MODELS) -> DataFrame:
    """Load arriving raw-zone files into every model table through file sinks.

    One query and one checkpoint per table: the source's log records which
    files were read and the sink's log which batches were committed, so each
    file's rows land exactly once whatever the batching, stops and restarts.
    Tables are registered over the sink folders; readers of a path use the
    sink's log and never see files of an unfinished batch.
    """
    queries = []
    for m in models:
        # One partition's rows of a batch go to a few tasks, so a batch adds a few files to it, not one per task.
        part = F.pmod(F.xxhash64("at"), F.lit(4))
        rows = _model_rows(lines, m).select(*m.column_names, "day", "minute").repartition("day", "minute", part)
        q = (rows.writeStream.format(zone.fmt).partitionBy("day", "minute")
             .option("checkpointLocation", f"{checkpoint_root}/{m.table_name}")
             .option("path", f"{zone.root}/{m.table_name}").outputMode("append")
             .trigger(availableNow=True).start())
        queries.append(q)
    run_available(queries)
    spark = lines.sparkSession
    parts = []
    for m in models:
        path = f"{zone.root}/{m.table_name}"
        register_table(spark, m.table_name, path, m.output_schema(), zone.fmt, database=zone.database)
        t = spark.read.schema(m.output_schema()).format(zone.fmt).load(path)
        parts.append(t.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("day", "minute").alias("partitions"))
                     .select(F.lit(m.name).alias("table_name"), "rows", "partitions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_dedupe_events(lines: DataFrame, out_path: str, checkpoint: str,
                         model: TableModel = SHIPPED_MODELS[0]) -> DataFrame:
    """Pass vehicle rows on, dropping re-delivered copies however far apart they arrive.

    The streaming de-duplication keeps every distinct row seen in its state
    store, which lies on disk; emitted rows
    are appended to a Parquet folder through a file sink, so a restart neither
    drops nor re-emits rows.
    """
    rows = _model_rows(lines, model).select(*model.column_names, "day", "minute")
    distinct = rows.dropDuplicates(rows.columns)
    q = (distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", out_path).outputMode("append").trigger(availableNow=True).start())
    run_available([q])
    return lines.sparkSession.read.schema(model.output_schema()).parquet(out_path)


# --- updatable result tables ---------------------------------------------------


#: Results of this many neighbouring batches are combined into one, as many of those again, and so on.
FAN_IN = 16


def batch_results(spark: SparkSession, root: str) -> dict[tuple[int, int], str]:
    """The folders that together hold the result of each batch once, by their first and last batch."""
    found = {}
    for name in files.names(spark, root):
        if files.exists(spark, f"{root}/{name}/_SUCCESS"):  # an attempt cut short is never read
            first, last, _ = name.split("-")
            found.setdefault((int(first), int(last)), f"{root}/{name}")
    return {span: path for span, path in found.items()
            if not any(other != span and other[0] <= span[0] and span[1] <= other[1] for other in found)}


def read_results(spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current contents of an updatable table (empty with ``schema`` before the first batch)."""
    paths = list(batch_results(spark, root).values())
    return combine(spark.read.schema(schema).parquet(*paths)) if paths else spark.createDataFrame([], schema)


def add_batch(root: str, schema: str, combine: Callable[[DataFrame], DataFrame], batch: DataFrame, batch_id: int) -> None:
    """Write the combined rows of a batch, then combine its neighbours when their number is full.

    ``combine`` maps rows of ``schema`` to fewer such rows and gives the same result
    whether applied to all rows or to combined parts of them.
    """
    spark = batch.sparkSession

    def write(rows: DataFrame, first: int) -> None:
        combine(rows).write.parquet(f"{root}/{first:012d}-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    done = batch_results(spark, root)
    if not any(first <= batch_id <= last for first, last in done):
        write(batch, batch_id)
    width = 1
    while (batch_id + 1) % (width * FAN_IN) == 0:
        width *= FAN_IN
    first = batch_id + 1 - width
    if width > 1 and not any(span[0] <= first and batch_id <= span[1] for span in done):
        parts = [path for span, path in batch_results(spark, root).items() if first <= span[0]]
        write(spark.read.schema(schema).parquet(*parts), first)


WINDOW_COUNT_SCHEMA = "window_start timestamp, organization_id string, rows bigint"
WINDOW_VEHICLE_SCHEMA = "window_start timestamp, organization_id string, data_id string"
POSITION_SCHEMA = ("data_id string, location_at timestamp, at timestamp, location_lat double, "
                   "location_lng double, organization_id string")


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "organization_id").agg(F.sum("rows").alias("rows"))


def stream_fleet_counts_5min(lines: DataFrame, state_root: str, checkpoint: str,
                             model: TableModel = SHIPPED_MODELS[0]) -> DataFrame:
    """Vehicle rows and distinct vehicles per organization in 5-minute event-time windows.

    No watermark: a late event is added to its own window whenever it arrives.
    Each batch adds its counts per window and its distinct (window, organization,
    vehicle) keys.
    """
    rows = _model_rows(lines, model)
    windowed = rows.select(F.window("at", "5 minutes").start.alias("window_start"), "organization_id", "data_id",
                           F.lit(1).cast("bigint").alias("rows"))
    counts, vehicles = f"{state_root}/counts", f"{state_root}/vehicles"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        add_batch(counts, WINDOW_COUNT_SCHEMA, _add_up, batch.drop("data_id"), batch_id)
        add_batch(vehicles, WINDOW_VEHICLE_SCHEMA, DataFrame.distinct, batch.filter(has_vehicle_id()).drop("rows"), batch_id)
        batch.unpersist()

    q = (windowed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_available([q])
    spark = lines.sparkSession
    c = read_results(spark, counts, WINDOW_COUNT_SCHEMA, _add_up)
    v = (read_results(spark, vehicles, WINDOW_VEHICLE_SCHEMA, DataFrame.distinct)
         .groupBy("window_start", "organization_id").agg(F.count(F.lit(1)).alias("vehicles")))
    same = [c[k].eqNullSafe(v[k]) for k in ("window_start", "organization_id")]
    return c.join(v, same, "left").select(c.window_start, c.organization_id, "rows",
                                          F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"))


def _latest(positions: DataFrame) -> DataFrame:
    return latest_position(positions).select(
        "data_id", "location_at", "at", "location_lat", "location_lng", "organization_id")


def stream_last_position(lines: DataFrame, state_root: str, checkpoint: str,
                         model: TableModel = SHIPPED_MODELS[0]) -> DataFrame:
    """Keep the latest position of every vehicle as events stream in.

    Each batch adds the latest position of the vehicles it holds: the greatest
    (location_at, at, lat, lng) with the smallest organization on ties, so an older
    event arriving later never replaces a newer position and any arrival order gives
    the same table.
    """
    positions = (_model_rows(lines, model)
                 .filter((F.col("event") == "update") & F.col("location_at").isNotNull() & has_vehicle_id())
                 .select("data_id", "location_at", "at", "location_lat", "location_lng", "organization_id"))
    q = (positions.writeStream
         .foreachBatch(lambda batch, batch_id: add_batch(state_root, POSITION_SCHEMA, _latest, batch, batch_id))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available([q])
    state = read_results(lines.sparkSession, state_root, POSITION_SCHEMA, _latest)
    return state.select("data_id", "organization_id", "location_at", "location_lat", "location_lng", "at")
