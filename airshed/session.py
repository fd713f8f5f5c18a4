"""Session helpers: pinned UTC time and the shared work folder.

Calendar columns (ISO week, day of year, dates, months) are defined on UTC
instants, so every job pins the session time zone to UTC before it builds a
plan. Jobs that write tables put them under the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage that every
executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (calendar columns are UTC-based)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``. On a local master with no
    such setting a fresh temporary folder is registered instead; on a cluster
    the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/airshed/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it reread.

    This cuts lineage: a lost executor costs a file read, not the work behind
    the table. The folder is new for each call and Spark's JVM deletes it when
    the session's process ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str | None):
    """Set a session setting for the duration of a block (``None`` leaves it).

    A streaming query captures the session settings when it starts (and
    its state layout stays fixed by the checkpoint), so a stateful stream
    can be given its own shuffle-partition count this way.
    """
    if value is None:
        yield
        return
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
