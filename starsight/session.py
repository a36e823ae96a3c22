"""Session construction and the shared folders jobs write to.

Jobs never invent machine-local scratch space: streaming checkpoints and state live
under the folder the cluster names in ``spark.checkpoint.dir``, and tables under the
session's ``spark.sql.warehouse.dir``.  Both are read from the session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "starsight") -> SparkSession:
    """A session with the settings the analyses are tuned for.

    AQE stays on so that shuffle partitions are coalesced and skewed join partitions
    split at run time; the session time zone is UTC so that ``loaded_at`` cut-offs do
    not shift with the host.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, the folder defaults to ``_checkpoints`` inside the
    warehouse directory, which is shared storage wherever tables are shared, and is
    registered with the SparkContext so that ``DataFrame.checkpoint`` uses it too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_tag(*parts: str) -> str:
    """A short stable tag for a set of inputs, so that state kept for one source folder
    is never resumed for another."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
