"""Session helpers.

Library code never creates a session on its own; jobs receive one.  ``build_session``
is a convenience for command-line runs and tests, and ``checkpoint_dir`` resolves the
shared folder used to cut long lineages.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC arithmetic and adaptive execution (runtime
# broadcast of small sides, partition coalescing and splitting of skewed join partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app: str = "quill", extra: dict | None = None) -> SparkSession:
    """A session with the settings above.  ``master=None`` keeps the master given by
    ``spark-submit``; ``shuffle_partitions=None`` keeps the cluster's setting."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Tell column names apart by letter case for a while."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


class NoSharedFolder(RuntimeError):
    """Raised on a cluster whose session names no ``spark.checkpoint.dir``."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must be present: scratch tables and streaming state have to
    live where every executor (and a restarted driver) can reach them.  Only a local
    session without the setting gets a fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="quill-ckpt-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
