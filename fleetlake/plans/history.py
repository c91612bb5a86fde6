"""Tables kept up to date between loads: organization history and current operating periods.

Each update merges the rows of new loads into what is stored and replaces it in one commit.
The stored table is made anew from all rows only after rows that it covers were withdrawn,
erased, replaced or compacted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.models import OPERATING_PERIOD_MODEL, VEHICLE_MODEL, TableModel
from fleetlake.operators.activity import merge_organization_runs, organization_runs, organization_versions
from fleetlake.operators.periods import merge_current_periods
from fleetlake.plans.corrections import migrate_to_date_partitions
from fleetlake.plans.loads import pending_pairs
from fleetlake.plans.zone import Zone, load_pending
from fleetlake.session import checkpointer
from fleetlake.sinks.catalog import register_table
from fleetlake.sinks.snapshots import Summary
from fleetlake.sources.tables import LOAD_LOG, feed_lines, read_table


def update_stored(zone: Zone, model: TableModel, name: str, build: Callable[[DataFrame], DataFrame],
                  merge: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Bring the stored table ``name`` up to the present rows of ``model``'s table, show it to SQL users and return it.

    ``build`` makes it from all rows; ``merge`` takes what is stored, the rows of new loads and all rows.
    """
    snapshot = zone.snapshot()
    state, past = snapshot.table(model.table_name), snapshot.summaries.get(name)
    rows, root = zone.rows(model, snapshot), f"{zone.root}/_stored/{name}"
    if past and past.withdrawn == snapshot.withdrawn and all(state.parts.get(p) == dates for p, dates in past.parts.items()):
        new = [p for p in state.parts if p not in past.parts]
        if not new:
            return zone.spark.read.parquet(f"{root}/{past.folder}")
        result = merge(zone.spark.read.parquet(f"{root}/{past.folder}"), rows.filter(F.col("load").isin(*new)), rows)
    else:
        result = build(rows)
    folder = snapshot.next_name()
    result.write.parquet(f"{root}/{folder}")
    snapshot.summaries[name] = Summary(folder, dict(state.parts), snapshot.withdrawn)
    zone.commit(snapshot, [])
    stored = zone.spark.read.parquet(f"{root}/{folder}")
    register_table(zone.spark, name, f"{root}/{folder}", stored.schema, partition_by=(), database=zone.database)
    return stored


def update_org_history(zone: Zone) -> DataFrame:
    """Every vehicle's organizations as dated versions; ``last_seen`` is a version's last row.

    A newer organization closes the open version, and late rows split or join closed ones.
    """
    keep = checkpointer(zone.spark)

    def merge(stored: DataFrame, new: DataFrame, rows: DataFrame) -> DataFrame:
        runs = stored.select("data_id", "organization_id", F.col("valid_from").alias("at"), F.col("last_seen").alias("last_at"), "rows")
        return organization_versions(merge_organization_runs(runs, new, rows, keep))

    return update_stored(zone, VEHICLE_MODEL, "vehicle_org_history", lambda rows: organization_versions(organization_runs(rows)), merge)


def update_current_periods(zone: Zone) -> DataFrame:
    """The newest version of every operating period and how many versions came; an older one never replaces it."""
    return update_stored(zone, OPERATING_PERIOD_MODEL, "current_operating_periods", lambda rows: merge_current_periods(None, rows),
                         lambda stored, new, rows: merge_current_periods(stored, new))


def _after_two_loads(spark: SparkSession, folder: str, model: TableModel, update: Callable[[Zone], DataFrame],
                     columns: Sequence[str]) -> DataFrame:
    """Load the files that the load log names, then all others, with an update after each load."""
    zone, lines = Zone.fresh(spark), feed_lines(spark, folder)
    migrate_to_date_partitions(zone, [model])
    logged = read_table(spark, folder, LOAD_LOG).select("object_key")
    load_pending(zone, lines, [model], pending_pairs(lines.join(logged, "object_key", "left_semi"), [model.name], zone.logged()))
    update(zone)
    load_pending(zone, lines, [model], pending_pairs(lines, [model.name], zone.logged()))
    return update(zone).select(*columns)


def vehicle_org_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated history of each vehicle's organization, one row per version, merged load by load."""
    return _after_two_loads(spark, folder, VEHICLE_MODEL, update_org_history,
                            ["data_id", "organization_id", "valid_from", "valid_to", "rows"])


def current_operating_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every operating period, merged load by load."""
    return _after_two_loads(spark, folder, OPERATING_PERIOD_MODEL, update_current_periods,
                            ["data_id", "organization_id", "operation_start", "operating_finish", "at", "versions"])
