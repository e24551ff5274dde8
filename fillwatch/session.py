"""Spark session settings and the shared work folder.

Jobs that must cut lineage or keep state (ledger runs, merged stores,
streaming checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster;
only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every fillwatch session wants: UTC timestamps, adaptive execution
# with skew-join splitting, and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fillwatch", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with fillwatch's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When neither the context nor the configuration names one, a local session
    gets a fresh temporary folder; a cluster session is refused, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fillwatch-checkpoint-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for fillwatch jobs")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job's files."""
    return f"{checkpoint_root(spark).rstrip('/')}/fillwatch/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the work folder and read it back, so that it is worked out once, however often it is read."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
