"""Spark session defaults and shared output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every rallylog job relies on: adaptive execution to size shuffles
# and split skewed join partitions at run time, UTC wall clock, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "rallylog",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with rallylog's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint dir.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``, and a
    session without one is an error, since executors don't share local folders.  In
    a local run, a fresh temporary folder becomes the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rallylog-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/rallylog/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage by writing it to the shared checkpoint folder as a Parquet table.

    Used where a plan fans out to several consumers (a repair plan feeds the
    rewrite, the audit and the rejects): later stages read the written rows
    instead of re-planning and recomputing the whole history, and a lost
    executor costs only the tasks after the checkpoint.  Parquet packs events far
    tighter than ``DataFrame.checkpoint``, and later stages read only the columns they use."""
    path = fresh_folder(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
