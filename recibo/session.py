"""Spark session settings and shared work folders.

Jobs that write (merges, loads, streams) need a folder every executor can
reach.  They take it from ``spark.checkpoint.dir``, which a cluster points at
shared storage; nothing falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the pipeline's plans are designed around: adaptive
# execution re-plans joins from real sizes, coalesces small shuffle
# partitions and splits skewed join partitions (a few chain stores and the
# shopping-bag product carry a large share of all lines).
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`ADAPTIVE_SETTINGS` to a running session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "recibo", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the pipeline's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**ADAPTIVE_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing jobs must not guess a local
    path that other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make ``DataFrame.checkpoint`` use the session's checkpoint folder.

    ``spark.checkpoint.dir`` is fixed when the application starts, so a
    ``fallback`` (for tests or a single machine) can only be given to the
    running context, and only when neither is set already.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if configured:
            context.setCheckpointDir(configured)
        elif fallback:
            context.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/recibo-{name}-{uuid.uuid4().hex[:12]}"
