"""Session settings and the shared working folder of jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (broadcast only below the measured threshold), splits skewed
# join partitions and coalesces small shuffle outputs.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "railspark", **conf: str):
    """A ``SparkSession.Builder`` with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and published tables.

    It is the folder named by ``spark.checkpoint.dir``; when that is unset,
    the checkpoint folder of the context, and else the warehouse folder. All
    of these are set by the cluster, so every executor sees the same path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/railspark/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: the context's checkpoint folder,
    else the session's ``spark.checkpoint.dir`` (or the shared folder)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/railspark/checkpoints"
    sc.setCheckpointDir(path)
    return path
