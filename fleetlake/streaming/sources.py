"""Streaming sources of raw-zone lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_FILE_SCHEMA = "object_key string, line_no bigint, body string"


def text_line_stream(spark: SparkSession, root: str, glob: str = "*.json",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of JSON files arriving under ``root`` as (object_key, body).

    ``object_key`` is the file path relative to ``root``.  Each file is read
    once; the checkpoint of the query using this source records which.
    """
    reader = (spark.readStream.format("text").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    prefix = root.rstrip("/") + "/"
    raw = reader.load(root)
    key = F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, '{prefix.split(':', 1)[-1]}') "
                 f"+ {len(prefix.split(':', 1)[-1])})")
    return raw.select(key.alias("object_key"), F.lit(None).cast("bigint").alias("line_no"),
                      F.col("value").alias("body"))


def parquet_line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw-zone lines stored as Parquet files (object_key, line_no, body) arriving under ``root``."""
    reader = spark.readStream.schema(LINE_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)
