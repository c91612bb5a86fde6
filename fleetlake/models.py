"""Declarative table models.

A table model says which envelopes form a table (those whose discriminator
equals the model name), which nested source paths become which typed output
columns, how missing values are treated, and which timestamp column gives the
``day`` / ``minute`` partition keys.

Models are configuration: a handful of rows per table.  They are brought to the
driver to build column expressions; the data itself never is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cast targets a model may name, with the Spark SQL type each one produces.
TYPE_NAMES = {
    "TimeStampType": "timestamp",
    "StringType": "string",
    "DoubleType": "double",
    "IntegerType": "int",
    "BooleanType": "boolean",
    "DateType": "date",
}

#: The same cast targets as Spark data types.
SPARK_TYPES = {
    "TimeStampType": T.TimestampType(),
    "StringType": T.StringType(),
    "DoubleType": T.DoubleType(),
    "IntegerType": T.IntegerType(),
    "BooleanType": T.BooleanType(),
    "DateType": T.DateType(),
}

#: Null policies: ``drop`` removes rows whose cast value is null, ``replace``
#: swaps an exactly empty text for the model's replacement value.
NULL_POLICIES = ("drop", "replace")

#: Partition columns every table gains, derived from the partition source.
PARTITION_COLUMNS = ("day", "minute")

#: Column of the envelope that names the target table.
DISCRIMINATOR = "on"

@dataclass(frozen=True)
class ColumnSpec:
    """One output column: where it comes from, its type and its null policy."""

    position: int
    source_path: str
    column_name: str
    data_type: str
    null_policy: str | None = None
    replacement: str | None = None

    @property
    def spark_type(self) -> str:
        return TYPE_NAMES[self.data_type]


@dataclass(frozen=True)
class TableModel:
    """A table built from the envelopes routed to ``name``.

    A model with no columns is a passthrough model: the routed envelopes are
    kept whole and nested, plus the partition keys.
    """

    name: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)
    partition_source: str = "at"

    @property
    def table_name(self) -> str:
        return f"{self.name}_table"

    @property
    def source_paths(self) -> list[str]:
        return [c.source_path for c in self.columns]

    @property
    def column_names(self) -> list[str]:
        return [c.column_name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.column_name == name:
                return c
        raise KeyError(name)

    def problems(self) -> list[str]:
        """Sorted distinct problem codes; empty when the model is usable."""
        found = set()
        names = [c.column_name for c in self.columns]
        for c in self.columns:
            if c.data_type not in TYPE_NAMES:
                found.add("unknown_type")
            if c.null_policy is not None and c.null_policy not in NULL_POLICIES:
                found.add("unknown_policy")
            if c.null_policy == "replace" and c.replacement is None:
                found.add("missing_replacement")
            if c.column_name in PARTITION_COLUMNS:
                found.add("reserved_column")
        if len(set(names)) != len(names):
            found.add("duplicate_column")
        if sorted(c.position for c in self.columns) != list(range(1, len(self.columns) + 1)):
            found.add("bad_positions")
        if self.columns:
            src = [c for c in self.columns if c.column_name == self.partition_source]
            if not src or src[0].data_type not in ("TimeStampType", "DateType"):
                found.add("bad_partition_source")
        return sorted(found)

    def with_column(self, spec: ColumnSpec) -> TableModel:
        return TableModel(self.name, self.columns + (spec,), self.partition_source)

    def output_schema(self) -> T.StructType:
        """Declared schema of the written table, partition keys last."""
        fields = [T.StructField(c.column_name, SPARK_TYPES[c.data_type], True) for c in self.columns]
        fields += [T.StructField(p, T.IntegerType(), True) for p in PARTITION_COLUMNS]
        return T.StructType(fields)


def _spec(position, source_path, column_name, data_type, null_policy=None, replacement=None):
    return ColumnSpec(position, source_path, column_name, data_type, null_policy, replacement)


# The two shipped models.  Table, path, column and type names are the schema
# that readers of the written tables rely on and must not change.
VEHICLE_MODEL = TableModel("vehicle", (
    _spec(1, "at", "at", "TimeStampType", "drop"),
    _spec(2, "event", "event", "StringType", "drop"),
    _spec(3, "data.id", "data_id", "StringType", "replace", " "),
    _spec(4, "data.location.at", "location_at", "TimeStampType", "replace", " "),
    _spec(5, "data.location.lat", "location_lat", "DoubleType", "replace", " "),
    _spec(6, "data.location.lng", "location_lng", "DoubleType", "replace", " "),
    _spec(7, "on", "on", "StringType", "drop"),
    _spec(8, "organization_id", "organization_id", "StringType", "drop"),
), "at")

OPERATING_PERIOD_MODEL = TableModel("operating_period", (
    _spec(1, "at", "at", "TimeStampType", "drop"),
    _spec(2, "event", "event", "StringType", "drop"),
    _spec(3, "data.id", "data_id", "StringType", "replace", " "),
    _spec(4, "data.start", "operation_start", "TimeStampType", "replace", " "),
    _spec(5, "data.finish", "operating_finish", "TimeStampType", "replace", " "),
    _spec(6, "on", "on", "StringType", "drop"),
    _spec(7, "organization_id", "organization_id", "StringType", "drop"),
), "at")

SHIPPED_MODELS = (VEHICLE_MODEL, OPERATING_PERIOD_MODEL)

#: Columns of the ``table_models`` configuration table.
MODEL_TABLE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("null_policy", T.StringType()),
    T.StructField("replacement", T.StringType()),
    T.StructField("partition_source", T.StringType()),
])


def models_from_table(models_df: DataFrame) -> list[TableModel]:
    """Build models from a ``table_models`` DataFrame (one row per column).

    Repeated rows describe the same column and are collapsed.  The table is
    configuration with a few rows per model, so it is collected.
    """
    rows = (models_df.select(*[f.name for f in MODEL_TABLE_SCHEMA.fields])
            .dropDuplicates(["table_name", "position", "column_name"])
            .orderBy("table_name", "position").collect())
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r["table_name"], []).append(r)
    models = []
    for name, cols in grouped.items():
        specs = tuple(ColumnSpec(int(r["position"]), r["source_path"], r["column_name"],
                                 r["data_type"], r["null_policy"], r["replacement"])
                      for r in cols if r["column_name"] is not None)
        models.append(TableModel(name, specs, cols[0]["partition_source"] or "at"))
    return models


def models_to_table(spark: SparkSession, models: Iterable[TableModel]) -> DataFrame:
    """The ``table_models`` rows describing ``models``."""
    rows = [(m.name, c.position, c.source_path, c.column_name, c.data_type, c.null_policy,
             c.replacement, m.partition_source) for m in models for c in m.columns]
    return spark.createDataFrame(rows, MODEL_TABLE_SCHEMA)


def model_problems(models_df: DataFrame) -> DataFrame:
    """Validate every model in a ``table_models`` DataFrame, as a Spark job.

    One row per table_name: ``valid`` and the sorted distinct ``problems`` codes.
    """
    known_types = F.array(*[F.lit(t) for t in TYPE_NAMES])
    m = models_df.dropDuplicates(["table_name", "position", "column_name", "source_path",
                                  "data_type", "null_policy", "replacement", "partition_source"])
    per_col = m.select(
        "table_name", "position", "column_name", "data_type", "partition_source",
        F.when(~F.array_contains(known_types, F.col("data_type")), F.lit("unknown_type")).alias("p1"),
        F.when(F.col("null_policy").isNotNull() & ~F.col("null_policy").isin(*NULL_POLICIES),
               F.lit("unknown_policy")).alias("p2"),
        F.when((F.col("null_policy") == "replace") & F.col("replacement").isNull(),
               F.lit("missing_replacement")).alias("p3"),
        F.when(F.col("column_name").isin(*PARTITION_COLUMNS), F.lit("reserved_column")).alias("p4"),
        F.when((F.col("column_name") == F.col("partition_source"))
               & F.col("data_type").isin("TimeStampType", "DateType"), F.lit(1)).alias("good_source"),
    )
    agg = per_col.groupBy("table_name").agg(
        F.array_distinct(F.flatten(F.collect_list(F.array_compact(F.array("p1", "p2", "p3", "p4"))))).alias("codes"),
        F.count("*").alias("n"),
        F.countDistinct("column_name").alias("distinct_names"),
        F.count_if(F.col("column_name").isNull()).alias("null_names"),
        F.sort_array(F.collect_list("position")).alias("positions"),
        F.max("good_source").alias("good_source"),
    )
    expected_positions = F.sequence(F.lit(1), F.col("n").cast("int"))
    extra = F.array_compact(F.array(
        F.when(F.col("distinct_names") + F.col("null_names") != F.col("n"), F.lit("duplicate_column")),
        F.when(F.col("positions") != expected_positions.cast("array<int>"), F.lit("bad_positions")),
        F.when(F.col("good_source").isNull(), F.lit("bad_partition_source")),
    ))
    problems = F.array_sort(F.array_distinct(F.concat(F.col("codes"), extra)))
    return agg.select("table_name", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def require_valid(models_df: DataFrame) -> None:
    """Raise before any data is read when a model in ``models_df`` is invalid."""
    bad = model_problems(models_df).filter(~F.col("valid")).collect()
    if bad:
        detail = "; ".join(f"{r['table_name']}: {', '.join(r['problems'])}" for r in bad)
        raise ValueError(f"invalid table models: {detail}")


def read_schema(paths: Iterable[str]) -> T.StructType:
    """Nested read schema covering ``paths`` with text leaves.

    Reading every leaf as text and casting afterwards keeps quoted numbers
    (``"48.15"``) and lets one schema serve every model; a path missing from the
    data reads as null instead of failing analysis.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for i, part in enumerate(parts):
            last = i == len(parts) - 1
            if last:
                node.setdefault(part, None)
            else:
                child = node.get(part)
                if not isinstance(child, dict):
                    child = {}
                    node[part] = child
                node = child

    def build(node: dict) -> T.StructType:
        return T.StructType([
            T.StructField(k, build(v) if isinstance(v, dict) else T.StringType(), True)
            for k, v in node.items()])

    return build(tree)


def union_paths(models: Sequence[TableModel], extra: Iterable[str] = ()) -> list[str]:
    """Source paths of all models plus ``extra``, first appearance first."""
    seen: dict[str, None] = {DISCRIMINATOR: None}
    for m in models:
        for p in m.source_paths:
            seen.setdefault(p, None)
    for p in extra:
        seen.setdefault(p, None)
    return list(seen)
