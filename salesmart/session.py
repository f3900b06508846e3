"""Spark session defaults and the shared work folder.

Jobs that must cut lineage or stage output write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  It is read from the session;
only a local session without one gets a fresh temporary folder, because a
machine-local folder is useless to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: AQE re-plans joins and coalesces
# shuffle partitions at run time, and skewed join partitions are split.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "salesmart", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is only needed outside ``spark-submit`` (for example
    ``local[8]`` on a laptop).  Extra keyword settings are passed through,
    with underscores standing for dots.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset on a local session a new
    temporary folder is created and registered; on a cluster an unset folder is
    an error, since a machine-local folder would not be shared.  Sessions
    without a SparkContext (Spark Connect) use the setting as it is.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="salesmart-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/salesmart/{purpose}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, purpose: str, source_root: str) -> str:
    """The folder that a job over ``source_root`` writes to, the same in every run, so that a rerun replaces it."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, source_root).hex[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/salesmart/{purpose}-{name}"
