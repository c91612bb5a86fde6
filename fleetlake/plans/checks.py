"""Feed-quality and model-checking jobs over a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.models import ColumnSpec, TableModel, model_problems, models_to_table, require_valid
from fleetlake.operators import quality
from fleetlake.operators.feed import envelopes
from fleetlake.session import checkpointer, fresh_workspace
from fleetlake.sinks.datasets import write_partitioned
from fleetlake.sources.tables import feed_lines, load_models, table_models_df


def load_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw-zone file: blank, malformed, routed, dropped and unrouted counts."""
    out = quality.load_quality_counts(feed_lines(spark, folder))
    return out.select("object_key", "lines", "blank", "malformed", "envelopes",
                      F.col("vehicle_rows"), F.col("operating_period_rows").alias("period_rows"),
                      "dropped", "unrouted")


def quarantine_malformed_lines(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    """Write every malformed raw line to a quarantine dataset and return what was written."""
    root = quarantine_root or fresh_workspace(spark, "quarantine")
    bad = quality.quarantine_malformed_lines(feed_lines(spark, folder))
    path = f"{root}/malformed_lines"
    write_partitioned(bad, path, partition_by=())
    return spark.read.parquet(path)


def quarantine_rejected_rows(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    """Write routed envelopes removed by drop policies to a quarantine dataset and return them."""
    root = quarantine_root or fresh_workspace(spark, "quarantine")
    rejected = quality.quarantine_rejected_rows(feed_lines(spark, folder), load_models(spark, folder))
    path = f"{root}/rejected_rows"
    write_partitioned(rejected, path, partition_by=())
    return spark.read.parquet(path)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields arriving in the feed that no table model reads, with how often each appears."""
    return quality.schema_drift_report(feed_lines(spark, folder), table_models_df(spark, folder), checkpointer(spark))


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One nested schema for the whole raw zone, as (path, data_type) rows."""
    return quality.infer_feed_schema(feed_lines(spark, folder))


def unrouted_entity_values(spark: SparkSession, folder: str) -> DataFrame:
    """Discriminator values that reach no table, with the near-miss table they resemble."""
    models_df = table_models_df(spark, folder)
    env = envelopes(feed_lines(spark, folder), load_models(spark, folder))
    return quality.unrouted_entity_values(env, models_df)


def validate_table_models(spark: SparkSession, folder: str) -> DataFrame:
    """Check every table model before any data is read, naming each rule it breaks."""
    return model_problems(table_models_df(spark, folder))


#: A proposed vehicle model for ``validate_model_change``: latitude as text,
#: longitude removed, battery added last.
PROPOSED_VEHICLE_CHANGE = {
    "retype": {"location_lat": "StringType"},
    "remove": ("location_lng",),
    "add": (("data.battery", "battery", "IntegerType", None, None),),
}


def model_change(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Compare two versions of one model's column rows.

    One row per column name in either: ``change`` is added, removed,
    type_changed or unchanged; only a type change is refused (``accepted`` false).
    """
    cur = current.select("column_name", F.col("data_type").alias("old_type"))
    new = proposed.select("column_name", F.col("data_type").alias("new_type"))
    both = cur.join(new, "column_name", "full_outer")
    change = (F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed")
              .when(F.col("old_type") != F.col("new_type"), "type_changed").otherwise("unchanged"))
    return both.select("column_name", change.alias("change"), (change != "type_changed").alias("accepted"))


def propose_vehicle_change(models_df: DataFrame, change: dict = PROPOSED_VEHICLE_CHANGE) -> DataFrame:
    """The vehicle model rows of ``models_df`` with ``change`` applied.

    Added columns go after the last position, in the order given.
    """
    cur = models_df.filter(F.col("table_name") == "vehicle").dropDuplicates(["table_name", "position"])
    dtype = F.col("data_type")
    for name, new_type in change["retype"].items():
        dtype = F.when(F.col("column_name") == name, F.lit(new_type)).otherwise(dtype)
    kept = cur.filter(~F.col("column_name").isin(*change["remove"])).withColumn("data_type", dtype)
    rows = [(i + 1, src, col, typ, pol, rep) for i, (src, col, typ, pol, rep) in enumerate(change["add"])]
    added = models_df.sparkSession.createDataFrame(
        rows, "offset int, source_path string, column_name string, data_type string, "
              "null_policy string, replacement string")
    last = cur.agg(F.max("position")).scalar()
    source = cur.agg(F.min("partition_source")).scalar()
    added = added.select(F.lit("vehicle").alias("table_name"), (last + F.col("offset")).cast("int").alias("position"),
                         "source_path", "column_name", "data_type", "null_policy", "replacement",
                         source.alias("partition_source"))
    return kept.select(*added.columns).unionByName(added)


def validate_model_change(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the proposed vehicle model change: additions pass, type changes are refused."""
    models_df = table_models_df(spark, folder)
    current = models_df.filter(F.col("table_name") == "vehicle").dropDuplicates(["table_name", "position"])
    return model_change(current, propose_vehicle_change(models_df))

#: Policies that ``preview_model_change`` proposes: (table, column) to (null policy, replacement).
PROPOSED_POLICIES = {
    ("operating_period", "operation_start"): ("drop", None),
    ("operating_period", "operating_finish"): ("drop", None),
    ("operating_period", "data_id"): ("replace", "unknown"),
    ("vehicle", "event"): (None, None),
    ("vehicle", "data_id"): ("replace", "unknown"),
}


def with_policies(models: Sequence[TableModel], policies: dict[tuple[str, str], tuple[str | None, str | None]]) -> list[TableModel]:
    """``models`` with the null policies and replacements of some columns changed."""
    def changed(model: TableModel, column: ColumnSpec) -> ColumnSpec:
        policy, replacement = policies.get((model.name, column.column_name), (column.null_policy, column.replacement))
        return replace(column, null_policy=policy, replacement=replacement)

    return [replace(m, columns=tuple(changed(m, c) for c in m.columns)) for m in models]


def preview_model_change(spark: SparkSession, folder: str, proposed: Sequence[TableModel] | None = None) -> DataFrame:
    """Rows lost, rows gained and values changed if ``proposed`` replaced the present models; nothing is written."""
    current = load_models(spark, folder)
    proposed = with_policies(current, PROPOSED_POLICIES) if proposed is None else proposed
    require_valid(models_to_table(spark, proposed))
    return quality.preview_model_change(feed_lines(spark, folder), current, proposed)


def feed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every envelope of the raw zone with its line and position: object_key, line_no, element, fields.

    Blank and malformed lines yield none; an array line yields one envelope per element.
    """
    models = load_models(spark, folder)
    return envelopes(feed_lines(spark, folder), models)
