"""The model-driven transform: route, flatten and cast, clean, add partition keys.

All steps are narrow (no shuffle) and built from Spark expressions, so Catalyst
merges them into one filter/project stage per table.  Every output expression
reads the original envelope, never an earlier output column, so an output name
can not hide a source path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.casts import cast_to, derive_day, derive_minute, parse_timestamp
from fleetlake.models import DISCRIMINATOR, TableModel
from fleetlake.sources.envelopes import envelope_path


def route(envelopes: DataFrame, name: str, discriminator: str = DISCRIMINATOR) -> DataFrame:
    """Envelopes whose discriminator equals ``name`` exactly (case and spaces matter)."""
    return envelopes.filter(F.col(discriminator) == F.lit(name))


def cast_expressions(model: TableModel) -> list[Column]:
    """One typed, renamed column per model column, in model order."""
    return [cast_to(c.data_type, envelope_path(c.source_path)).alias(c.column_name)
            for c in model.columns]


def drop_condition(model: TableModel) -> Column | None:
    """Rows to keep under the ``drop`` policies: every such column not null."""
    cond = None
    for c in model.columns:
        if c.null_policy == "drop":
            term = F.col(c.column_name).isNotNull()
            cond = term if cond is None else cond & term
    return cond


def replace_expression(model: TableModel, name: str) -> Column:
    """``replace`` policy: exactly empty text becomes the replacement; null stays null.

    The policy applies to text columns only; on a typed column an empty text has
    already become null by the cast, so there is nothing to replace.
    """
    c = model.column(name)
    col = F.col(name)
    if c.null_policy == "replace" and c.data_type == "StringType":
        return F.when(col == F.lit(""), F.lit(c.replacement)).otherwise(col).alias(name)
    return col


def apply_null_policies(df: DataFrame, model: TableModel) -> DataFrame:
    """Drop rows failing a ``drop`` policy, then apply ``replace`` policies."""
    cond = drop_condition(model)
    if cond is not None:
        df = df.filter(cond)
    if any(c.null_policy == "replace" and c.data_type == "StringType" for c in model.columns):
        df = df.select(*[replace_expression(model, n) for n in model.column_names],
                       *[F.col(x) for x in df.columns if x not in model.column_names])
    return df


def partition_keys(ts: Column) -> list[Column]:
    """``day`` and ``minute`` columns from a timestamp column."""
    return [derive_day(ts).alias("day"), derive_minute(ts).alias("minute")]


def build_table(envelopes: DataFrame, model: TableModel, keep: Sequence[str] = (),
                discriminator: str = DISCRIMINATOR) -> DataFrame:
    """The rows ``model`` builds from ``envelopes``.

    ``keep`` names envelope columns (such as ``object_key``) carried through
    ahead of the model columns, for per-file accounting.
    """
    routed = route(envelopes, model.name, discriminator)
    carried = [F.col(k) for k in keep]
    if not model.columns:
        return passthrough(routed, model, keep)
    typed = routed.select(*carried, *cast_expressions(model))
    cleaned = apply_null_policies(typed, model)
    ts = F.col(model.partition_source)
    return cleaned.select(*carried, *[F.col(n) for n in model.column_names], *partition_keys(ts))


def passthrough(routed: DataFrame, model: TableModel, keep: Sequence[str] = ()) -> DataFrame:
    """A model with no columns: envelopes kept whole and nested, none dropped."""
    env_cols = [c for c in routed.columns if c not in ("object_key", "line_no", "element", *keep)]
    ts = parse_timestamp(F.col(model.partition_source))
    return routed.select(*[F.col(k) for k in keep], *[F.col(f"`{c}`") for c in env_cols],
                         *partition_keys(ts))


def rejected_rows(envelopes: DataFrame, model: TableModel, keep: Sequence[str] = ()) -> DataFrame:
    """Routed envelopes that the ``drop`` policies remove, with the failing columns.

    ``null_columns`` lists, sorted, the drop-policy columns that are null after casting.
    """
    routed = route(envelopes, model.name)
    typed = routed.select(*[F.col(k) for k in keep], *cast_expressions(model))
    drop_cols = [c.column_name for c in model.columns if c.null_policy == "drop"]
    if not drop_cols:
        return typed.filter(F.lit(False)).withColumn("null_columns", F.array().cast("array<string>"))
    nulls = F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(n).isNull(), F.lit(n)) for n in drop_cols])))
    return typed.withColumn("null_columns", nulls).filter(F.size("null_columns") > 0)

