"""Session settings and checkpoint-folder resolution."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "vacantia", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder, as configured for the cluster.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh folder under the system temporary
    directory is used; on a cluster an unset folder returns None, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="vacantia-checkpoint-")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables under the checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir must be set to a shared folder for this job")
    return f"{base.rstrip('/')}/{name}"


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used for intermediate results that are read many times; losing an
    executor then doesn't recompute the whole lineage. A cluster without a
    checkpoint folder raises an error, as recomputing would go unnoticed.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("spark.checkpoint.dir must be set to a shared folder for this job")
    return df.checkpoint(eager=True)
