"""Spark session construction and the shared work folder.

Every job runs under UTC with adaptive query execution on, so that shuffle partition counts are
coalesced at run time and skewed join partitions are split.  Intermediate tables and stream
checkpoints live under ``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_ROOTS: dict[int, str] = {}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Join strategy: broadcast only what is known to be small; the threshold is a size bound
    # checked by the planner from statistics, so growing tables fall back to a shuffle join.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lakeshore",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session (tests, a laptop)
    may fall back to a fresh private folder; a cluster must name shared storage.
    """
    sc = spark.sparkContext
    cached = _ROOTS.get(id(sc))
    if cached:
        return cached
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="lakeshore-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    _ROOTS[id(sc)] = root
    return root


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A new path under the shared folder: ``fresh`` (the default) adds a unique run component,
    so a run never writes over what another run wrote."""
    path = os.path.join(checkpoint_root(spark), "lakeshore", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path
