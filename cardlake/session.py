"""Session set-up and the shared working folder.

Jobs that write datasets (landing folders, report exports, status logs,
curated tables) put them under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder holds checkpoints that cut long
lineages. The folder is read from the session and never invented here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall-clock times, AQE for runtime
# coalescing and skew-join splitting, streaming state kept in RocksDB (on
# disk, so keyed state larger than memory survives), and no web UI.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cardlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings above; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to Spark's own checkpoint folder. Where neither is set, a
    session on one machine works under its warehouse directory; on a cluster
    that directory may not be shared, so the job stops instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = os.path.join(warehouse, "_cardlake_work")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's reliable checkpoints at the shared folder if none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh`` adds a unique run folder."""
    base = os.path.join(shared_dir(spark), "cardlake", *parts)
    if fresh:
        base = os.path.join(base, uuid.uuid4().hex)
    return base


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    return path[len("file:") :] if path.startswith("file:") else path
