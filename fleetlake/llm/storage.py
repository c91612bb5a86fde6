"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from fleetlake.session import fresh_workspace


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{fresh_workspace(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a plain path or as an address such as ``file:///`` or ``hdfs://``."""
    if "://" in uri or uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


@contextmanager
def new_file(folder: str, suffix: str):
    """Open a file under a name no other task attempt uses; yields (name, stream).

    A writer returns the name with its rows, so only files of attempts that Spark
    counted as successful are ever read.  Files of lost attempts stay unread.
    """
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{root}/{name}", compression=None) as stream:
        yield name, stream
