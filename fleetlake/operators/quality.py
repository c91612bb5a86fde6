"""Feed quality: line accounting, quarantines, unrouted values, schema discovery.

Nothing here changes which rows the tables receive: the reports read the same
lines through the same parse and routing rules as the transform.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.models import DISCRIMINATOR, SHIPPED_MODELS, TableModel, read_schema, union_paths
from fleetlake.operators.transform import cast_expressions, rejected_rows
from fleetlake.sources.envelopes import classify_lines, explode_envelopes


def line_kinds(lines: DataFrame, models: Sequence[TableModel] = SHIPPED_MODELS) -> DataFrame:
    """Each line with ``blank``, ``malformed`` and its parsed ``envelopes``."""
    return classify_lines(lines, read_schema(union_paths(models)))


def load_quality_counts(lines: DataFrame, models: Sequence[TableModel] = SHIPPED_MODELS) -> DataFrame:
    """Per file: lines, blank, malformed, envelopes, rows per model table, dropped and unrouted.

    One pass: every line yields one row per envelope (or one empty row), and
    line-level counters are taken from the first row of each line only.
    Laws: envelopes = sum of table rows + dropped + unrouted; lines >= blank + malformed.
    Per-model columns are named ``<model>_rows``.
    """
    kinds = line_kinds(lines, models)
    env_fields = kinds.schema["envelopes"].dataType.elementType.fieldNames()
    rows = kinds.select("object_key", "blank", "malformed",
                        F.posexplode_outer("envelopes").alias("element", "env"))
    first = F.col("element").isNull() | (F.col("element") == 0)
    flat = rows.select("object_key", "blank", "malformed", "element", first.alias("first"),
                       *[F.col("env").getField(f).alias(f) for f in env_fields])
    typed = flat.select("*", *[F.struct(*cast_expressions(m)).alias(f"typed_{m.name}") for m in models])
    agg = [F.count_if(F.col("first")).alias("lines"),
           F.count_if(F.col("first") & F.col("blank")).alias("blank"),
           F.count_if(F.col("first") & F.col("malformed")).alias("malformed"),
           F.count(F.col("element")).alias("envelopes")]
    dropped = F.lit(False)
    for m in models:
        routed = F.col(DISCRIMINATOR) == F.lit(m.name)
        kept = _kept(m, F.col(f"typed_{m.name}"))
        agg.append(F.count_if(routed & kept).alias(f"{m.name}_rows"))
        dropped = dropped | (routed & ~kept)
    names = [m.name for m in models]
    unrouted = F.col("element").isNotNull() & (F.col(DISCRIMINATOR).isNull() | ~F.col(DISCRIMINATOR).isin(*names))
    agg += [F.count_if(dropped).alias("dropped"), F.count_if(unrouted).alias("unrouted")]
    return typed.groupBy("object_key").agg(*agg)


def _kept(model: TableModel, typed: Column) -> Column:
    """The model's drop policies evaluated on a struct of its typed columns."""
    term = F.lit(True)
    for c in model.columns:
        if c.null_policy == "drop":
            term = term & typed.getField(c.column_name).isNotNull()
    return term


def _row_under(model: TableModel | None, version: str) -> Column:
    """The typed values an envelope has under a model (null where it is routed elsewhere), policies not yet applied."""
    if model is None:
        return F.lit(None).alias(version)
    return F.when(F.col(DISCRIMINATOR) == F.lit(model.name), F.struct(*cast_expressions(model))).alias(version)


def preview_model_change(lines: DataFrame, current: Sequence[TableModel], proposed: Sequence[TableModel]) -> DataFrame:
    """What changes if ``proposed`` replaces ``current``, per table_name and column_name.

    ``changed`` counts envelopes that give a row under both models with different values in
    the column; ``lost`` those that give one only under the current model because the
    proposed one drops rows without a value here; ``gained`` the reverse.  A column that a
    model lacks is null there.  The lines are read once, and each task sends one row of counts per table.
    """
    env = explode_envelopes(lines, read_schema(union_paths([*current, *proposed])), keep=())
    old_models, new_models = ({m.name: m for m in models} for models in (current, proposed))
    out = None
    for name in dict.fromkeys([*old_models, *new_models]):
        old, new = old_models.get(name), new_models.get(name)
        rows = env.filter(F.col(DISCRIMINATOR) == F.lit(name)).select(_row_under(old, "old"), _row_under(new, "new"))
        is_row = [F.lit(False) if m is None else F.col(v).isNotNull() & _kept(m, F.col(v)) for m, v in ((old, "old"), (new, "new"))]
        rows = rows.select("old", "new", is_row[0].alias("in_old"), is_row[1].alias("in_new"))
        columns = dict.fromkeys([*(old.column_names if old else ()), *(new.column_names if new else ())])
        counts = [F.struct(F.lit(c).alias("column_name"),
                           F.count_if(F.col("in_old") & F.col("in_new") & ~_same(_final(old, "old", c), _final(new, "new", c))).alias("changed"),
                           F.count_if(F.col("in_old") & ~F.col("in_new") & _drops(new, "new", c)).alias("lost"),
                           F.count_if(F.col("in_new") & ~F.col("in_old") & _drops(old, "old", c)).alias("gained")) for c in columns]
        table = rows.agg(F.array(*counts).alias("counts")).select(F.lit(name).alias("table_name"), F.inline("counts"))
        out = table if out is None else out.unionByName(table)
    return out


def _same(a: tuple[Column, str | None], b: tuple[Column, str | None]) -> Column:
    """Equal values, two nulls included; values of different types are compared as text."""
    if None not in (a[1], b[1]) and a[1] != b[1]:
        return a[0].cast("string").eqNullSafe(b[0].cast("string"))
    return a[0].eqNullSafe(b[0])


def _final(model: TableModel | None, version: str, name: str) -> tuple[Column, str | None]:
    """A column's value in the table, with its type; null if the model lacks it."""
    if model is None or name not in model.column_names:
        return F.lit(None), None
    spec, value = model.column(name), F.col(version).getField(name)
    if spec.null_policy == "replace" and spec.data_type == "StringType":
        value = F.when(value == "", F.lit(spec.replacement)).otherwise(value)
    return value, spec.data_type


def _drops(model: TableModel | None, version: str, name: str) -> Column:
    """True where the model drops an envelope because this column has no value."""
    if model is None or name not in model.column_names or model.column(name).null_policy != "drop":
        return F.lit(False)
    return F.col(version).getField(name).isNull()


def quarantine_malformed_lines(lines: DataFrame, models: Sequence[TableModel] = SHIPPED_MODELS) -> DataFrame:
    """Lines that are neither blank nor a JSON object / array of objects, unchanged."""
    return (line_kinds(lines, models).filter(F.col("malformed"))
            .select("object_key", "line_no", "body"))


def quarantine_rejected_rows(lines: DataFrame, models: Sequence[TableModel] = SHIPPED_MODELS) -> DataFrame:
    """Routed envelopes removed by a drop policy, with the failing columns and the raw ``at``."""
    schema = read_schema(union_paths(models))
    env = explode_envelopes(lines, schema).withColumn("raw_at", F.col("at"))
    parts = []
    for m in models:
        r = rejected_rows(env, m, keep=("object_key", "line_no", "raw_at"))
        parts.append(r.select("object_key", "line_no", F.lit(m.name).alias("table_name"), "null_columns", "raw_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unrouted_entity_values(envelopes: DataFrame, models_df: DataFrame) -> DataFrame:
    """Discriminator values that reach no table, and the table each would reach ignoring case and spaces.

    ``models_df`` is the ``table_models`` table.
    """
    names = models_df.select("table_name").distinct()
    on = F.col(DISCRIMINATOR)
    unrouted = envelopes.join(names, on == names.table_name, "left_anti")
    counts = unrouted.groupBy(on.alias("on_value")).agg(F.count(F.lit(1)).alias("envelopes"))
    near = names.select(F.col("table_name").alias("near_table"),
                        F.lower(F.trim(F.col("table_name"))).alias("norm"))
    keyed = counts.withColumn("norm", F.lower(F.regexp_replace("on_value", r"^\s+|\s+$", "")))
    return (keyed.join(near, "norm", "left")
            .groupBy("on_value", "envelopes").agg(F.min("near_table").alias("near_table")))


# --- schema discovery -------------------------------------------------------


def envelope_variants(lines: DataFrame) -> DataFrame:
    """Every envelope of the valid lines as a VARIANT ``v``.

    Validity follows the same parse as the transform; the variant holds the fields
    that no model names.  Of a key that an object repeats, the last value counts.
    """
    kinds = classify_lines(lines, T.StructType([T.StructField(DISCRIMINATOR, T.StringType())]))
    body = F.col("body")
    array = F.when(body.rlike(r"^\s*\["), body).otherwise(F.concat(F.lit("["), body, F.lit("]")))
    return _entries(kinds.filter(F.col("envelopes").isNotNull()).select(F.parse_json(array).alias("v"))).select("v")


def _entries(rows: DataFrame) -> DataFrame:
    """The fields or elements of each variant ``v`` as ``key`` and ``v``, beside the other columns."""
    entries = rows.sparkSession.tvf.variant_explode(F.col("t.v").outer()).select("key", F.col("value").alias("v"))
    others = [F.col(f"t.{c}") for c in rows.columns if c != "v"]
    return rows.alias("t").lateralJoin(entries.alias("e")).select(*others, "e.key", "e.v")


def infer_feed_schema(lines: DataFrame) -> DataFrame:
    """One row per field path with the type that covers all its non-null values.

    struct when all values are objects (its children are listed too); boolean,
    bigint or double when all are of that kind (integers and fractions give
    double); string otherwise, also when all values are null.  A path under a
    non-struct parent is not listed.

    The types are merged in one pass over the lines; what reaches the Spark driver is
    the merged schema, as with Spark's own inference.
    """
    merged = envelope_variants(lines).agg(F.schema_of_variant_agg("v")).first()[0]
    # The text names objects OBJECT<...>, which Spark's schema syntax calls STRUCT; quoted field names stay as they are.
    ddl = re.sub(r"(`(?:[^`]|``)*`)|OBJECT<", lambda m: m[1] or "STRUCT<", merged)
    found: dict[str, str] = {}
    for path, kind in _field_types(T.StructType.fromDDL(f"envelope {ddl}")["envelope"].dataType):
        known = found.setdefault(path, kind)
        if known != kind:  # a dot in a field name can give two fields one path
            found[path] = "double" if {known, kind} == {"bigint", "double"} else "string"
    return lines.sparkSession.createDataFrame(list(found.items()), "path string, data_type string")


def _field_types(schema: T.DataType, prefix: str = "") -> Iterator[tuple[str, str]]:
    for field in schema.fields if isinstance(schema, T.StructType) else ():
        kind = field.dataType
        whole = isinstance(kind, T.LongType) or isinstance(kind, T.DecimalType) and kind.scale == 0
        yield prefix + field.name, (
            "struct" if isinstance(kind, T.StructType) else "boolean" if isinstance(kind, T.BooleanType)
            else "bigint" if whole else "double" if isinstance(kind, T.NumericType) else "string")
        yield from _field_types(kind, f"{prefix}{field.name}.")


def leaf_paths(envelopes: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The dotted path of every value in the envelopes that is neither null nor an object.

    Objects are opened one level per step until none is left.  ``checkpoint`` is applied
    to the objects of each level, so the lines are parsed once.
    """
    cut = checkpoint or (lambda df: df)
    objects, leaves = cut(envelopes.select(F.lit("").alias("prefix"), "v")), None
    while not objects.isEmpty():
        fields = _entries(objects).select(F.concat("prefix", "key").alias("path"), "v",
                                          F.schema_of_variant("v").alias("kind"))
        is_object = F.col("kind").startswith("OBJECT")
        level = fields.filter(~is_object & (F.col("kind") != "VOID")).select("path")
        leaves = level if leaves is None else leaves.unionByName(level)
        objects = cut(fields.filter(is_object).select(F.concat("path", F.lit(".")).alias("prefix"), "v"))
    return envelopes.sparkSession.createDataFrame([], "path string") if leaves is None else leaves


def schema_drift_report(lines: DataFrame, model_paths: DataFrame,
                        checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Leaf paths in the feed that no model reads, with how many envelopes carry them.

    A leaf is any non-null value that is not an object.  A path is read by a
    model when it equals a source path or is a prefix of one followed by a dot.
    ``model_paths`` has a ``source_path`` column (from ``table_models``).
    """
    counts = (leaf_paths(envelope_variants(lines), checkpoint)
              .groupBy("path").agg(F.count(F.lit(1)).alias("envelopes")))
    parts = F.split("source_path", r"\.")
    read = model_paths.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "."))).alias("path"))
    return counts.join(read, "path", "left_anti")
