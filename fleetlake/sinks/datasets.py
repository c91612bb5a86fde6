"""Writing partitioned datasets.

Rows are appended, never written with partition overwrite: the day-of-month /
minute-of-hour layout puts rows of different months in the same partition, so
overwriting one would delete other months' rows.

Before the write the rows are rebalanced on the partition keys (the
``REBALANCE`` hint): adaptive execution then splits a partition that is too big
and merges small ones, so each output partition gets a few well-sized files
instead of one file per task per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models import PARTITION_COLUMNS

#: Formats a table may be written in.
FORMATS = ("parquet", "orc", "json", "csv")

#: Options that make text formats round-trip exactly.  CSV marks null as \N so
#: it stays apart from empty text (written as a quoted empty field).
FORMAT_OPTIONS = {
    "csv": {"header": "true", "escape": "\"", "nullValue": "\\N",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"},
}


def is_stream_sink(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is the output folder of a streaming file sink."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_spark_metadata")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet",
                      partition_by: Sequence[str] = PARTITION_COLUMNS, mode: str = "append") -> None:
    """Append ``df`` to the dataset at ``path``, partitioned by ``partition_by``.

    Refuses a folder owned by a streaming sink: readers of such a folder trust
    its commit log and would never see batch-appended files.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    if mode not in ("append", "errorifexists"):
        raise ValueError("datasets are only appended to; partitions are never overwritten")
    spark = df.sparkSession
    if is_stream_sink(spark, path):
        raise ValueError(f"{path} is written by a streaming query; batch appends would be invisible")
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode(mode).format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_dataset(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by ``write_partitioned`` with its declared schema."""
    return spark.read.format(fmt).options(**FORMAT_OPTIONS.get(fmt, {})).schema(schema).load(path)
