"""Session settings and the shared work folder.

Jobs that write tables, stream checkpoints or stored results put them under the
folder the cluster names in ``spark.checkpoint.dir``: it is shared by every
executor, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and shuffle
# partition counts from runtime statistics and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Running aggregates keep one state row per group with no watermark; RocksDB
    # keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "landfall",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir() or path
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a scratch folder there is
        # shared by all of its executor threads.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/landfall/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of a named input table under a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"
