"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every careledger session relies on.  Timestamps in the stored
#: tables are UTC wall-clock values, so the session zone is pinned to UTC.
#: Adaptive execution sizes shuffle partitions from measured map output
#: (about 256 MB each), splits skewed join partitions, and turns joins into
#: broadcasts only after measuring the smaller side.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "careledger", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Stored timestamps carry no zone and mean UTC; read them as such."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish intermediate tables write below it.
    The folder must be on storage every executor can reach; it is never a
    machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store prefix) before running write jobs")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/careledger/{job}/{uuid.uuid4().hex}"
