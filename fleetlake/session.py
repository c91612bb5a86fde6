"""Session settings and the shared working folder.

All jobs pin the session time zone to UTC: the day-of-month and minute-of-hour
partition keys, and every date bucket, are defined in UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on.  UTC makes the partition keys and dates well
#: defined.  AQE re-plans joins and coalesces or splits shuffle partitions at
#: run time; the small minimum coalesced size keeps a small partitioned write
#: spread over several tasks, while large inputs still get partitions of the
#: advisory size and skewed ones are split.  A join side is broadcast when it is under 10 MB,
#: by its file size or by its measured shuffle output.  An object that repeats a key is
#: still an object, and streaming state lives on disk, so it can outgrow memory.  A batch saves
#: only its changes to the state, and keys are not looked up just to count them.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir``.  When that is unset the
    session must be local (tests, a laptop); then a fresh temporary folder is
    used and registered as the checkpoint folder.  On a cluster an unset value is
    an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            folder = os.path.dirname(current.rstrip("/"))
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        folder = tempfile.mkdtemp(prefix="fleetlake-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a DataFrame to the shared folder and cuts its lineage.

    The rows are kept as Parquet: compressed, read only in the columns that are needed, and
    of a known size, so that a small table is broadcast instead of shuffling what it joins.
    """

    def keep(df: DataFrame) -> DataFrame:
        path = fresh_workspace(spark, "kept")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return keep


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
