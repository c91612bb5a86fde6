"""Listing folders on the cluster file system (HDFS, object stores, local).

Only names are read, through the Hadoop FileSystem API from the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, sorted; none if there is no folder."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def matches(spark: SparkSession, pattern: str) -> bool:
    """True if any file or folder has a path like ``pattern``."""
    fs, p = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def partition_folders(spark: SparkSession, path: str, depth: int) -> list[list[str]]:
    """The ``column=value`` steps of each partition folder ``depth`` levels below ``path``."""
    fs, p = _fs(spark, "/".join([path, *["*=*"] * depth]))
    return [str(s.getPath().toUri().getPath()).split("/")[-depth:] for s in fs.globStatus(p) or []]
