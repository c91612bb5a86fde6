"""Loads that hold damaged files back as a whole until someone has inspected and released them.

A file is judged by its own lines before any reader can see its rows.  Held files stay out of
every later load and rebuild of the zone; releasing one loads it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.models import TableModel, models_from_table, require_valid
from fleetlake.operators.quality import load_quality_counts
from fleetlake.plans.loads import pending_pairs
from fleetlake.plans.zone import Zone, write_pairs
from fleetlake.session import checkpointer
from fleetlake.sources.tables import feed_lines, table_models_df

#: The largest share of a file's units that may be unusable.
MAX_LOST_SHARE = "0.02"


def judge_files(lines: DataFrame, models: Sequence[TableModel], max_share: str = MAX_LOST_SHARE) -> DataFrame:
    """Per file: units (events and malformed lines), lost (those that give no row though they should), held.

    Shares are compared in whole numbers, so a file exactly at the limit passes.
    """
    most, of = Decimal(max_share).as_integer_ratio()
    units, lost = F.col("envelopes") + F.col("malformed"), F.col("dropped") + F.col("malformed")
    return (load_quality_counts(lines, models).select("object_key", units.alias("units"), lost.alias("lost"))
            .withColumn("held", F.col("lost") * of > F.col("units") * most))


def load_with_gate(zone: Zone, lines: DataFrame, models: Sequence[TableModel], max_share: str = MAX_LOST_SHARE) -> DataFrame:
    """Load the files of ``lines`` that are in no table yet, except those with too much unusable content.

    All tables, the load log and the list of held files change in one commit.  A held file is
    judged again by each run, so a corrected delivery loads by itself.  Returns one row per
    file judged now: object_key, units, lost, held, and <model>_rows, the rows it added.
    """
    keep, snapshot = checkpointer(zone.spark), zone.snapshot()
    pending = keep(pending_pairs(lines, [m.name for m in models], zone.loaded(snapshot)))
    judged = keep(judge_files(lines.join(pending, "object_key", "left_semi"), models, max_share))
    if judged.isEmpty():
        added = zone.spark.createDataFrame([], "object_key string, table_name string, rows_added bigint")
    else:
        name = snapshot.next_name()
        reason = F.format_string(f"%d of %d units are unusable, more than a share of {max_share}", "lost", "units")
        held = judged.filter("held").select("object_key", "units", "lost", reason.alias("reason"))
        zone.hold(zone.held(snapshot).join(judged, "object_key", "left_anti").unionByName(held), name, snapshot)
        added = write_pairs(zone, lines, models, pending, name, snapshot)
        zone.commit(snapshot, models)
    rows = added.groupBy("object_key").agg(*(F.sum(F.when(F.col("table_name") == m.name, F.col("rows_added"))).alias(f"{m.name}_rows")
                                             for m in models))
    return judged.join(rows, "object_key", "left").na.fill(0, [f"{m.name}_rows" for m in models])


def release_files(zone: Zone, lines: DataFrame, models: Sequence[TableModel], keys: Sequence[str]) -> DataFrame:
    """Load the held files named ``keys`` after all; files that are not held are left alone.

    Returns object_key, table_name and rows_added of what was loaded now.
    """
    snapshot = zone.snapshot()
    held = zone.held(snapshot)
    chosen = F.col("object_key").isin(*keys)
    pairs = checkpointer(zone.spark)(pending_pairs(held.filter(chosen), [m.name for m in models], zone.loaded(snapshot)))
    if pairs.isEmpty():
        return zone.spark.createDataFrame([], "object_key string, table_name string, rows_added bigint")
    name = snapshot.next_name()
    zone.hold(held.filter(~chosen), name, snapshot)
    added = write_pairs(zone, lines, models, pairs, name, snapshot)
    zone.commit(snapshot, models)
    return added.drop("digest")


def load_with_quality_gate(spark: SparkSession, folder: str, zone: Zone | None = None) -> DataFrame:
    """Load the raw zone's files, holding back those of which more than 2% is unusable."""
    models_df = table_models_df(spark, folder)
    require_valid(models_df)
    loaded = load_with_gate(zone or Zone.fresh(spark), feed_lines(spark, folder), models_from_table(models_df))
    return loaded.select("object_key", "units", "lost", "held", "vehicle_rows", F.col("operating_period_rows").alias("period_rows"))
