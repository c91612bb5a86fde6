"""Envelopes and model tables built from raw-zone lines.

These helpers give every report the same view of the feed: one parse of each
line with a read schema covering all model paths plus the extra payload fields
some reports need.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.models import (OPERATING_PERIOD_MODEL, SHIPPED_MODELS, VEHICLE_MODEL, TableModel,
                              read_schema, union_paths)
from fleetlake.operators.transform import build_table
from fleetlake.sources.envelopes import explode_envelopes

#: Payload fields outside the shipped models that reports read.
EXTRA_PAYLOAD_PATHS = ("data.battery", "data.charging", "data.licensed_on")


def envelopes(lines: DataFrame, models: Sequence[TableModel] = SHIPPED_MODELS,
              extra: Sequence[str] = (), keep: tuple[str, ...] = ("object_key", "line_no")) -> DataFrame:
    """One row per envelope of ``lines`` with the fields the models (and ``extra``) read."""
    schema = read_schema(union_paths(models, extra))
    return explode_envelopes(lines, schema, keep)


def model_table(lines: DataFrame, model: TableModel, keep: Sequence[str] = ()) -> DataFrame:
    """The rows ``model`` builds from ``lines``."""
    env_keep = tuple(dict.fromkeys(("object_key", "line_no", *keep)))
    return build_table(envelopes(lines, [model], keep=env_keep), model, keep)


def vehicle_table(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed, cleaned vehicle table built from raw-zone lines."""
    return model_table(lines, VEHICLE_MODEL, keep)


def operating_period_table(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed, cleaned operating-period table built from raw-zone lines."""
    return model_table(lines, OPERATING_PERIOD_MODEL, keep)


def both_tables(lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                models: Sequence[TableModel] = SHIPPED_MODELS) -> DataFrame:
    """Rows of several model tables together, tagged by ``table_name``.

    ``columns`` must exist in every model (for instance ``at``, ``organization_id``).
    When those columns, and every drop-policy column, are specified the same way
    in all models, the rows come from a single parse of the lines: route to any of
    the models, cast once, apply the shared policies.  Otherwise each model's
    table is built separately and the results are unioned.
    """
    specs = [{c.column_name: replace(c, position=0) for c in m.columns} for m in models]
    drop_cols = {c.column_name for m in models for c in m.columns if c.null_policy == "drop"}
    needed = set(columns) | drop_cols | {m.partition_source for m in models}
    shared = all(all(n in s for s in specs) and len({s[n] for s in specs}) == 1 for n in needed)
    if shared and len({m.partition_source for m in models}) == 1:
        first = models[0]
        cols = tuple(c for c in first.columns if c.column_name in needed)
        merged = TableModel(first.name, tuple(_renumber(cols)), first.partition_source)
        env_keep = tuple(dict.fromkeys(("object_key", "line_no", *keep)))
        env = envelopes(lines, models, keep=env_keep)
        names = [m.name for m in models]
        tagged = env.filter(F.col("on").isin(*names)).withColumn(
            "table_name", F.concat(F.col("on"), F.lit("_table")))
        routed = tagged.withColumn("on", F.lit(first.name))
        built = build_table(routed, merged, (*keep, "table_name"))
        # Restore the routed value of the discriminator column.
        if "on" in columns:
            built = built.withColumn("on", F.regexp_replace("table_name", "_table$", ""))
        return built.select(*keep, *columns, "table_name")
    parts = []
    for model in models:
        t = model_table(lines, model, keep)
        parts.append(t.select(*keep, *columns).withColumn("table_name", F.lit(model.table_name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _renumber(cols):
    return [replace(c, position=i + 1) for i, c in enumerate(cols)]
