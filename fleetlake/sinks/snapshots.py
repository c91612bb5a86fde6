"""What a zone's tables consist of, in one small file per change.

A load writes new data files and never touches old ones.  Only the snapshot that is written
last makes them part of the tables, for all tables and the load log together.  A job that
stops earlier leaves files that no snapshot names, and the next job starts from the last
complete snapshot.  Readers may be many; one job at a time may change a zone.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from fleetlake.models import PARTITION_COLUMNS
from fleetlake.sinks import files


@dataclass
class TableState:
    """A table's partition columns and its parts; each part lists the dates that later parts replaced."""

    partition_by: list[str] = field(default_factory=lambda: list(PARTITION_COLUMNS))
    parts: dict[str, list[str]] = field(default_factory=dict)


@dataclass
class Summary:
    """A report kept as files in ``folder``, and the parts and withdrawals of the table that it covers."""

    folder: str
    parts: dict[str, list[str]]
    withdrawn: str | None


@dataclass
class Snapshot:
    """All tables, the load log's folders in order, the folders of withdrawn files and of files held back,
    the erased organizations and the reports kept between loads."""

    number: int = 0
    tables: dict[str, TableState] = field(default_factory=dict)
    log: list[str] = field(default_factory=list)
    withdrawn: str | None = None
    erased: list[str] = field(default_factory=list)
    held: str | None = None
    summaries: dict[str, Summary] = field(default_factory=dict)

    def table(self, name: str) -> TableState:
        return self.tables.setdefault(name, TableState())

    def next_name(self) -> str:
        """A name for new files that sorts after those of all earlier changes."""
        return f"{self.number + 1:012d}-{uuid.uuid4().hex[:8]}"


def _complete(spark: SparkSession, folder: str) -> str | None:
    for name in reversed(files.names(spark, folder)):
        if files.exists(spark, f"{folder}/{name}/_SUCCESS"):
            return name
    return None


def read_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """The last complete snapshot in ``folder``; an empty one if there is none."""
    name = _complete(spark, folder)
    if name is None:
        return Snapshot()
    found = json.loads(spark.read.text(f"{folder}/{name}").first()[0])
    return Snapshot(**found | {"tables": {t: TableState(**state) for t, state in found["tables"].items()},
                               "summaries": {n: Summary(**s) for n, s in found.get("summaries", {}).items()}})


def write_snapshot(spark: SparkSession, folder: str, snapshot: Snapshot) -> None:
    """Make ``snapshot`` the current one; it counts from the moment its ``_SUCCESS`` file exists."""
    taken = files.names(spark, folder)
    snapshot.number = max(snapshot.number, int(taken[-1]) if taken else 0) + 1
    text = spark.createDataFrame([(json.dumps(asdict(snapshot)),)], "value string").coalesce(1)
    text.write.text(f"{folder}/{snapshot.number:012d}")
