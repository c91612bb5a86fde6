"""Readers for the input tables and for raw-zone files.

The jobs take a folder of Parquet tables (``<folder>/<name>.parquet``):

* ``feed_lines``      every line of every raw-zone file (object_key, line_no, body)
* ``source_objects``  listing of the source drop
* ``landed_objects``  listing of the raw zone
* ``load_log``        (file, table) pairs already loaded
* ``table_models``    the declarative table models

``raw_zone_lines`` produces the same ``feed_lines`` shape straight from JSON
files, for deployments where the raw zone is a folder of files.
"""

from __future__ import annotations

import io
import re
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.models import SHIPPED_MODELS, TableModel, models_from_table
from fleetlake.session import configure

FEED_LINES = "feed_lines"
SOURCE_OBJECTS = "source_objects"
LANDED_OBJECTS = "landed_objects"
LOAD_LOG = "load_log"
TABLE_MODELS = "table_models"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder`` (the session is set to the settings the jobs need)."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw-zone line (object_key, line_no, body)."""
    return read_table(spark, folder, FEED_LINES).select("object_key", "line_no", "body")


def table_models_df(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE_MODELS)


def load_models(spark: SparkSession, folder: str | None) -> list[TableModel]:
    """Models from ``<folder>/table_models.parquet``; the shipped models without a folder."""
    if folder is None:
        return list(SHIPPED_MODELS)
    return models_from_table(table_models_df(spark, folder))


def json_lines(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """The ``body`` of every line of every file under ``root``; large files are split over tasks."""
    return (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(root)
            .withColumnRenamed("value", "body"))


def raw_zone_lines(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Every line of every file under ``root`` as (object_key, line_no, body).

    Files are read whole with the ``binaryFile`` source (one row per file, so a
    file is never split between tasks and line numbers are exact) and split into
    lines on the executors.  ``object_key`` is the path relative to ``root``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(root))
    text = F.decode(F.col("content"), "UTF-8")
    # A final newline ends the last line; it does not start another one.
    lines = F.split(F.regexp_replace(text, r"\n$", ""), r"\r?\n", -1)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(path_of(root)), "")
    return (files.select(rel.alias("object_key"), F.posexplode(lines).alias("pos", "body"))
            .select("object_key", (F.col("pos") + 1).cast("bigint").alias("line_no"), "body"))


def file_lines(keys: DataFrame, root: str) -> DataFrame:
    """The lines of the files ``keys`` (object_key) under ``root``, like ``raw_zone_lines``; no other file is read."""

    def read(batches):
        from pyarrow import fs
        system, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for key in batch["object_key"]:
                with system.open_input_stream(f"{base}/{key}") as stream, io.TextIOWrapper(
                        stream, encoding="utf-8", errors="replace", newline="\n") as text:
                    lines = enumerate(text, 1)
                    while some := list(islice(lines, 10_000)):
                        numbers, bodies = zip(*some)
                        yield pd.DataFrame({"object_key": key, "line_no": numbers,
                                            "body": [b.removesuffix("\n").removesuffix("\r") for b in bodies]})

    spread = keys.select("object_key").distinct().repartition(keys.sparkSession.sparkContext.defaultParallelism * 4, "object_key")
    return spread.mapInPandas(read, "object_key string, line_no bigint, body string")


def path_of(root: str) -> str:
    """The path of a folder without scheme and host, ending in a slash."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
