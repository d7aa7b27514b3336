"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every furrow job relies on: ANSI semantics, adaptive execution with skew-join
# splitting (one crop cycle can hold a large share of all lines), and UTC so that date parts
# never depend on the machine's zone.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "furrow", conf: dict | None = None) -> SparkSession:
    """Return a session with the furrow defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name shared storage; it is read, never replaced. Only a
    local-mode session without the setting gets a fresh folder of its own, so that tests and
    laptop runs work without configuration.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage for this cluster")
    folder = tempfile.mkdtemp(prefix="furrow-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder
