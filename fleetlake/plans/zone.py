"""The structured zone: one table per model, changed only through snapshots.

``<root>/<table>/load=<name>/day=<d>/minute=<m>`` holds the rows of one load.  Each row keeps
the raw-zone file it came from, so a file's rows can be replaced or withdrawn later.  The
load log records which version of each file is in each table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.models import PARTITION_COLUMNS, TableModel, read_schema, union_paths
from fleetlake.operators.transform import build_table
from fleetlake.session import checkpointer, fresh_workspace
from fleetlake.sinks.catalog import DEFAULT_DATABASE, literal, point_view, qualified, quote, register_dataset
from fleetlake.sinks.datasets import read_dataset, write_partitioned
from fleetlake.sinks.files import make_dirs, partition_folders
from fleetlake.sinks.snapshots import Snapshot, TableState, read_snapshot, write_snapshot
from fleetlake.sources.envelopes import explode_envelopes, may_hold

#: One entry per file and table whenever its state changes; ``loaded`` is false once its rows are withdrawn.
LOG_SCHEMA = "object_key string, table_name string, digest string, loaded boolean, loaded_at timestamp, run_id string"
#: Files that a quality check keeps out of the tables, and why.
HELD_SCHEMA = "object_key string, units bigint, lost bigint, reason string"
#: The raw-zone file of each row.
SOURCE = "source_file"
#: The partition column of a table that has one partition per date.
DATE = "event_date"


def normal_id(c: F.Column) -> F.Column:
    """An organization id without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


@dataclass
class Zone:
    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE
    fmt: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession, database: str = DEFAULT_DATABASE, fmt: str = "parquet") -> Zone:
        """A new zone in a fresh folder under the shared folder."""
        return cls(spark, fresh_workspace(spark, "structured"), database, fmt)

    # --- snapshots --------------------------------------------------------

    def snapshot(self) -> Snapshot:
        return read_snapshot(self.spark, f"{self.root}/_snapshots")

    def commit(self, snapshot: Snapshot, models: Sequence[TableModel]) -> None:
        """Make all changes of ``snapshot`` count at once, then show them to SQL users."""
        write_snapshot(self.spark, f"{self.root}/_snapshots", snapshot)
        self.register(models, snapshot)

    # --- data -------------------------------------------------------------

    def folder(self, model: TableModel, state: TableState) -> str:
        by = "" if tuple(state.partition_by) == PARTITION_COLUMNS else "_by_" + "_".join(state.partition_by)
        return f"{self.root}/{model.table_name}{by}"

    def columns(self, model: TableModel, state: TableState) -> list[str]:
        """The columns that users see, partition columns last."""
        return list(dict.fromkeys([*model.column_names, *PARTITION_COLUMNS, *state.partition_by]))

    def write(self, model: TableModel, rows: DataFrame, name: str, state: TableState) -> None:
        """Write ``rows`` as the new part ``name``, which nobody reads before a commit."""
        if DATE in state.partition_by:
            rows = rows.withColumn(DATE, F.to_date("at"))
        if SOURCE not in rows.columns:
            rows = rows.withColumn(SOURCE, F.lit(None).cast("string"))
        write_partitioned(rows.select(*self.stored(model, state).names, *state.partition_by),
                          f"{self.folder(model, state)}/load={name}", self.fmt, state.partition_by, "errorifexists")

    def part(self, model: TableModel, name: str, state: TableState) -> DataFrame:
        """The rows written as part ``name``, read from its files."""
        return read_dataset(self.spark, f"{self.folder(model, state)}/load={name}", self.stored(model, state), self.fmt)

    def stored(self, model: TableModel, state: TableState) -> T.StructType:
        """The columns inside the data files."""
        return T.StructType([f for f in model.output_schema() if f.name not in state.partition_by]).add(SOURCE, "string")

    def dataset(self, model: TableModel, state: TableState) -> str:
        """The catalog table over all parts, read or not; made if there is none."""
        schema = T.StructType([*self.stored(model, state), T.StructField("load", T.StringType()),
                               *(T.StructField(c, T.DateType() if c == DATE else T.IntegerType()) for c in state.partition_by)])
        make_dirs(self.spark, self.folder(model, state))
        return register_dataset(self.spark, model.table_name, self.folder(model, state), schema, self.fmt,
                                ["load", *state.partition_by], self.database)

    def query(self, model: TableModel, snapshot: Snapshot, columns: str | None = None) -> str:
        """SQL for the table's rows in ``snapshot``."""
        state = snapshot.table(model.table_name)
        parts = []
        whole = [literal(p) for p, replaced in state.parts.items() if not replaced]
        if whole:
            parts.append(f"t.load IN ({', '.join(whole)})")
        parts += [f"(t.load = {literal(p)} AND t.{DATE} NOT IN ({', '.join(f'DATE {literal(d)}' for d in replaced)}))"
                  for p, replaced in state.parts.items() if replaced]
        where = f"({' OR '.join(parts) or 'false'})"
        if snapshot.withdrawn:
            where += (f" AND NOT EXISTS (SELECT 1 FROM parquet.{quote(f'{self.root}/_withdrawn/{snapshot.withdrawn}')} w "
                      f"WHERE w.table_name = {literal(model.name)} AND w.object_key = t.{SOURCE} AND t.load < w.before)")
        columns = columns or ", ".join(f"t.{quote(c)}" for c in self.columns(model, state))
        return f"SELECT {columns} FROM {qualified(self.database, self.dataset(model, state))} t WHERE {where}"

    def rows(self, model: TableModel, snapshot: Snapshot | None = None) -> DataFrame:
        """The table's rows with the file and the part that each is from."""
        return self.spark.sql(self.query(model, snapshot or self.snapshot(), "t.*"))

    # --- catalog ----------------------------------------------------------

    def register(self, models: Sequence[TableModel], snapshot: Snapshot | None = None) -> None:
        """Show the tables of ``snapshot`` to SQL users, typed even when empty, with the partitions of new parts."""
        snapshot = snapshot or self.snapshot()
        for m in models:
            state = snapshot.table(m.table_name)
            table = qualified(self.database, self.dataset(m, state))
            for part in state.parts:
                if self.spark.sql(f"SHOW PARTITIONS {table} PARTITION (load = {literal(part)})").isEmpty():
                    self._add_partitions(table, f"{self.folder(m, state)}/load={part}", part, len(state.partition_by))
            self.spark.sql(f"REFRESH TABLE {table}")
            point_view(self.spark, m.table_name, self.query(m, snapshot), self.database)

    def _add_partitions(self, table: str, path: str, part: str, depth: int, at_once: int = 500) -> None:
        folders = partition_folders(self.spark, path, depth)
        for start in range(0, len(folders), at_once):
            specs = []
            for steps in folders[start:start + at_once]:
                pairs = [step.split("=", 1) for step in steps]
                values = ", ".join(f"{quote(k)} = {'null' if v == '__HIVE_DEFAULT_PARTITION__' else literal(v)}" for k, v in pairs)
                specs.append(f"PARTITION (load = {literal(part)}, {values})")
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")

    def name(self, model: TableModel) -> str:
        return qualified(self.database, model.table_name)

    def table(self, model: TableModel) -> DataFrame:
        """The table as SQL users see it."""
        return self.spark.table(f"{self.database}.{model.table_name}")

    def partition_count(self, model: TableModel) -> int:
        """Partitions of the table, from the catalog (no data is read)."""
        state = self.snapshot().table(model.table_name)
        found = self.spark.sql(f"SHOW PARTITIONS {qualified(self.database, self.dataset(model, state))}")
        part = F.regexp_extract("partition", "^load=([^/]*)/(.*)$", 1)
        return (found.filter(part.isin(*state.parts)).select(F.regexp_extract("partition", "^load=([^/]*)/(.*)$", 2))
                .distinct().count())

    # --- load log ---------------------------------------------------------

    def loaded(self, snapshot: Snapshot) -> DataFrame:
        """The files in the tables now: object_key, table_name, digest (of the version loaded) and run_id."""
        if not snapshot.log:
            return self.spark.createDataFrame([], LOG_SCHEMA).drop("loaded", "loaded_at")
        entries = self.spark.read.schema(LOG_SCHEMA).parquet(*(f"{self.root}/_load_log/{name}" for name in snapshot.log))
        last = entries.groupBy("object_key", "table_name").agg(F.max_by(F.struct("digest", "loaded", "run_id"), "run_id").alias("e"))
        return last.filter("e.loaded").select("object_key", "table_name", "e.digest", "e.run_id")

    def logged(self, prior_log: DataFrame | None = None) -> DataFrame:
        """Distinct (object_key, table_name) pairs loaded so far: ``prior_log`` plus this zone's log."""
        pairs = self.loaded(self.snapshot()).select("object_key", "table_name")
        return pairs if prior_log is None else pairs.union(prior_log.select("object_key", "table_name")).distinct()

    def record(self, pairs: DataFrame, name: str, loaded: bool = True) -> DataFrame:
        """Write log entries for (object_key, table_name, digest), valid once a snapshot lists ``name``; returns them."""
        path = f"{self.root}/_load_log/{name}"
        pairs.select("object_key", "table_name", "digest", F.lit(loaded).alias("loaded"),
                     F.current_timestamp().alias("loaded_at"), F.lit(name).alias("run_id")).write.parquet(path)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def withdraw(self, pairs: DataFrame, name: str, snapshot: Snapshot) -> None:
        """Take the rows that earlier parts hold of (object_key, table_name) out of the tables of ``snapshot``."""
        gone = pairs.select("object_key", "table_name", F.lit(name).alias("before"))
        if snapshot.withdrawn:
            gone = gone.unionByName(self.spark.read.parquet(f"{self.root}/_withdrawn/{snapshot.withdrawn}"))
        gone.groupBy("object_key", "table_name").agg(F.max("before").alias("before")).write.parquet(f"{self.root}/_withdrawn/{name}")
        snapshot.withdrawn = name

    def held(self, snapshot: Snapshot | None = None) -> DataFrame:
        """The files held back from all tables: object_key, units, lost, reason."""
        snapshot = snapshot or self.snapshot()
        if not snapshot.held:
            return self.spark.createDataFrame([], HELD_SCHEMA)
        return self.spark.read.schema(HELD_SCHEMA).parquet(f"{self.root}/_held/{snapshot.held}")

    def hold(self, files: DataFrame, name: str, snapshot: Snapshot) -> None:
        """Let ``files`` be all that is held back from the tables of ``snapshot``."""
        files.write.parquet(f"{self.root}/_held/{name}")
        snapshot.held = name

    def unread_folders(self) -> list[str]:
        """Folders of parts that the tables no longer read, for a retention job to delete once no query uses them."""
        snapshot, found = self.snapshot(), []
        for table in snapshot.tables:
            for by in ("", f"_by_{DATE}"):
                for steps in partition_folders(self.spark, f"{self.root}/{table}{by}", 1):
                    state = snapshot.tables[table]
                    live = (by == "") == (tuple(state.partition_by) == PARTITION_COLUMNS) and steps[0][5:] in state.parts
                    if not live:
                        found.append(f"{self.root}/{table}{by}/{steps[0]}")
        return found


def content_digests(lines: DataFrame) -> DataFrame:
    """One digest per raw-zone file, which changes when any line is changed, added, removed or moved."""
    parts = [F.sum(F.xxhash64(F.lit(seed), "line_no", "body").cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return lines.groupBy("object_key").agg(F.concat_ws(":", F.count("*"), *parts).alias("digest"))


def written_stats(zone: Zone, written: dict[str, tuple[TableModel, int]]) -> DataFrame:
    """One row per model: rows written in this run and the table's partitions per the catalog."""
    rows = [(name, n, zone.partition_count(model)) for name, (model, n) in written.items()]
    return zone.spark.createDataFrame(rows, "table_name string, rows bigint, partitions bigint")


def table_stats(zone: Zone, models: Sequence[TableModel]) -> DataFrame:
    """Rows and distinct (day, minute) partitions of each registered model table, read from its data."""
    parts = [zone.table(m).agg(F.count(F.lit(1)).alias("rows"),
                               F.count_distinct("day", "minute").alias("partitions"))
             .select(F.lit(m.name).alias("table_name"), "rows", "partitions") for m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loadable_envelopes(lines: DataFrame, models: Sequence[TableModel], snapshot: Snapshot) -> DataFrame:
    """The envelopes of ``lines`` for the models, without those of erased organizations."""
    env = explode_envelopes(lines, read_schema(union_paths(models, ["organization_id"])), keep=("object_key",))
    env = env.withColumnRenamed("object_key", SOURCE).filter(F.col("on").isin(*[m.name for m in models]))
    if snapshot.erased:
        env = env.filter(~F.coalesce(normal_id(F.col("organization_id")).isin(*snapshot.erased), F.lit(False)))
    return env


def write_pairs(zone: Zone, lines: DataFrame, models: Sequence[TableModel], pairs: DataFrame, name: str,
                snapshot: Snapshot) -> DataFrame:
    """Add the rows of (object_key, table_name) ``pairs`` to ``snapshot`` as the new parts ``name``, and log them.

    Files held back are left out.  Returns the other pairs with their digests and ``rows_added``.
    """
    if snapshot.held:
        pairs = pairs.join(zone.held(snapshot), "object_key", "left_anti")
    # Kept, the pairs have a known size: few of them are broadcast, and the lines are not shuffled to find their files.
    pairs = checkpointer(zone.spark)(pairs.select("object_key", "table_name").distinct())
    # A load's files mostly have neighbouring keys, so their range drops most other lines before any text is looked at.
    near = lines.filter(F.col("object_key").between(*pairs.agg(F.min("object_key"), F.max("object_key")).first()))
    wanted = near.join(pairs.select("object_key").distinct(), "object_key", "left_semi")
    entries = zone.record(pairs.join(content_digests(wanted), "object_key", "left"), name)
    added = zone.spark.createDataFrame([], f"{SOURCE} string, table_name string, rows_added bigint")
    for m in models:
        # Each table parses only the lines that can be its own, so no parsed lines are kept for the next one.
        own = near.join(pairs.filter(F.col("table_name") == m.name), "object_key", "left_semi").filter(may_hold(F.col("body"), m.name))
        state = snapshot.table(m.table_name)
        zone.write(m, build_table(loadable_envelopes(own, models, snapshot), m, keep=(SOURCE,)), name, state)
        state.parts[name] = []
        added = added.union(zone.part(m, name, state).groupBy(SOURCE).agg(F.lit(m.name), F.count("*")))
    snapshot.log.append(name)
    added = added.withColumnRenamed(SOURCE, "object_key")
    return entries.join(added, ["object_key", "table_name"], "left").select(
        "object_key", "table_name", "digest", F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"))


def load_pending(zone: Zone, lines: DataFrame, models: Sequence[TableModel], pending: DataFrame) -> DataFrame:
    """Load the pending (object_key, table_name) pairs exactly once.

    All tables and the log change in one commit; a run that stops earlier has loaded
    nothing.  Returns one row per pending pair with ``rows_added``.
    """
    snapshot = zone.snapshot()
    loaded = write_pairs(zone, lines, models, pending, snapshot.next_name(), snapshot)
    zone.commit(snapshot, models)
    return loaded.drop("digest")
