"""Datasets as catalog tables that are always there.

What users query is a view, such as ``fleet.vehicle_table``.  Below it, each dataset folder
has a table of its own that keeps the schema, format and partitions.  Replacing a view is
one step in the catalog, so a reader finds the old contents or the new ones, never none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake.models import PARTITION_COLUMNS
from fleetlake.sinks.datasets import FORMAT_OPTIONS

DEFAULT_DATABASE = "fleet"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def register_dataset(spark: SparkSession, table: str, path: str, schema: T.StructType, fmt: str = "parquet",
                     partition_by: Sequence[str] = PARTITION_COLUMNS, database: str = DEFAULT_DATABASE) -> str:
    """The name of the catalog table over the dataset at ``path``, made if it does not exist.

    It has the declared schema, so an empty dataset is typed and can be queried.  Columns
    that a later schema adds are added; rows written before read null there.
    """
    ensure_database(spark, database)
    key = hashlib.md5(f"{path.rstrip('/')} {fmt}".encode()).hexdigest()[:10]
    name = f"{table}_{key}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        known = set(spark.table(f"{database}.{name}").columns)
        added = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema if f.name not in known)
        if added:
            spark.sql(f"ALTER TABLE {qualified(database, name)} ADD COLUMNS ({added})")
        return name
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(quote(p) for p in partition_by)})" if partition_by else ""
    options = ", ".join(f"{literal(k)} = {literal(v)}" for k, v in FORMAT_OPTIONS.get(fmt, {}).items())
    options = f" OPTIONS ({options})" if options else ""  # SQL must read the files as they were written
    spark.sql(f"CREATE TABLE {qualified(database, name)} ({cols}) USING {fmt}{options}{parts} LOCATION {literal(path)}")
    return name


def point_view(spark: SparkSession, table: str, query: str, database: str = DEFAULT_DATABASE) -> None:
    """Let ``table`` show what ``query`` selects, from one moment to the next."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, table)} AS {query}")


def register_table(spark: SparkSession, table: str, path: str, schema: T.StructType, fmt: str = "parquet",
                   partition_by: Sequence[str] = PARTITION_COLUMNS, database: str = DEFAULT_DATABASE) -> str:
    """Let SQL users read the dataset at ``path`` as ``database.table``, with all partitions it has now."""
    name = register_dataset(spark, table, path, schema, fmt, partition_by, database)
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{name}")):  # a stream's folder lists its own
        spark.sql(f"ALTER TABLE {qualified(database, name)} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {qualified(database, name)}")
    point_view(spark, table, f"SELECT {', '.join(quote(f.name) for f in schema)} FROM {qualified(database, name)}", database)
    return qualified(database, table)


def table_columns(spark: SparkSession, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Columns of a registered dataset: column_name, data_type, is_partition, in table order."""
    cols = spark.catalog.listColumns(f"{database}.{table}")
    rows = [(c.name, c.dataType, bool(c.isPartition), i) for i, c in enumerate(cols)]
    schema = "column_name string, data_type string, is_partition boolean, ordinal int"
    return spark.createDataFrame(rows, schema)
